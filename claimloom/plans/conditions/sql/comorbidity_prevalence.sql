-- uses: patient_conditions, cohort_index_study, patient_profile
WITH banded AS (
    SELECT patient_id, unnest(['All', CASE WHEN age > 17 THEN '18+' WHEN age = 17 THEN '17' WHEN age > 11 THEN '12-16'
                                           WHEN age > 5 THEN '6-11' WHEN age >= 0 THEN '0-5' END]) AS age_band
    FROM cohort_index_study JOIN patient_profile USING (patient_id)
), grouped AS (
    SELECT category, condition, list(patient_id) AS members
    FROM patient_conditions JOIN cohort_index_study USING (patient_id)
    WHERE confirmed
    GROUP BY ROLLUP (category, condition)
    HAVING count(*) > 0
), counts AS (
    SELECT coalesce(category, 'Overall') AS category, coalesce(condition, 'Overall') AS condition, age_band,
           count(*) FILTER (list_contains(members, patient_id)) AS patients, count(*) AS band_patients
    FROM grouped, banded
    WHERE age_band IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, 100 * patients / band_patients AS pct FROM counts
