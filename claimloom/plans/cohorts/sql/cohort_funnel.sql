-- uses: study_claims, lookback_diagnoses, patient_profile
WITH confirmed AS (
    SELECT DISTINCT patient_id
    FROM lookback_diagnoses a
    JOIN lookback_diagnoses b USING (patient_id)
    WHERE b.claim_date - a.claim_date BETWEEN 1 AND 90
), steps AS (
    SELECT 1 AS step, 'treated' AS step_name, count(DISTINCT patient_id) AS patients
    FROM study_claims WHERE label = 'legacy'
    UNION ALL SELECT 2, 'diagnosed', count(DISTINCT patient_id) FROM lookback_diagnoses
    UNION ALL SELECT 3, 'confirmed', count(*) FROM confirmed
    UNION ALL SELECT 4, 'male', count(*) FROM confirmed JOIN patient_profile USING (patient_id) WHERE gender = 'M'
)
SELECT *, round(1000 * patients / (SELECT nullif(patients, 0) FROM steps WHERE step = 1)) / 10 AS pct_of_first
FROM steps
