-- uses: patient_conditions, cohort_index_study, patient_profile
WITH ages AS (
    SELECT category, condition, basis, if(basis = 'onset', year(first_date) - birth_year, age)::INTEGER AS age
    FROM patient_conditions JOIN cohort_index_study USING (patient_id) JOIN patient_profile USING (patient_id),
         (VALUES ('onset'), ('current')) bases(basis)
    WHERE confirmed AND birth_year IS NOT NULL
)
SELECT category, condition, basis, age,
       CASE WHEN age > 17 THEN '18+' WHEN age = 17 THEN '17' WHEN age > 11 THEN '12-16' WHEN age > 5 THEN '6-11'
            WHEN age >= 0 THEN '0-5' END AS age_band,
       count(*) AS patients,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY category, condition, basis)) / 10 AS pct
FROM ages
GROUP BY category, condition, basis, age
