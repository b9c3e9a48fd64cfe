-- uses: territory_periods, patient_360, study_claims
WITH segments AS (
    SELECT 'insurance' AS split, unnest(['Medicaid', 'Medicare', 'Commercial', 'Unknown']) AS segment
    UNION ALL SELECT 'age', unnest(['<5', '5-10', '11-16', '17+', 'Unknown'])
    UNION ALL SELECT 'severity', unnest(['Severe', 'Attenuated'])
), facts AS (
    SELECT patient_id, territory_id, claim_date, unnest(['insurance', 'age', 'severity']) AS split,
           unnest([CASE WHEN latest_insurance ILIKE '%medicaid%' THEN 'Medicaid'
                        WHEN latest_insurance ILIKE '%medicare%' THEN 'Medicare'
                        WHEN latest_insurance ILIKE '%commercial%' THEN 'Commercial' ELSE 'Unknown' END,
                   coalesce(age_band, 'Unknown'), severity]) AS segment
    FROM patient_360 JOIN study_claims USING (patient_id)
    WHERE kind = 'NEW'
)
SELECT territory_id, period, split, segment,
       count(DISTINCT patient_id) FILTER (claim_date BETWEEN first_day AND last_day) AS patients
FROM (FROM territory_periods, segments)
LEFT JOIN facts USING (territory_id, split, segment)
GROUP BY ALL
