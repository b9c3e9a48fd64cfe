-- uses: study_claims
WITH treated AS (
    SELECT patient_id, if(count(DISTINCT feed) = 2, 'both', min(feed) || '_only') AS segment
    FROM study_claims
    WHERE label = 'legacy' AND in_long
    GROUP BY patient_id
)
SELECT segment, count(patient_id) AS patients
FROM (VALUES ('medical_only'), ('pharmacy_only'), ('both')) s(segment)
LEFT JOIN treated USING (segment)
GROUP BY segment
