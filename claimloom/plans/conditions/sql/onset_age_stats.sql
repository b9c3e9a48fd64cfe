-- uses: patient_conditions, cohort_index_study, patient_profile
WITH onsets AS (
    SELECT category, coalesce(condition, 'Overall') AS condition, year(min(first_date)) - min(birth_year) AS onset
    FROM patient_conditions JOIN cohort_index_study USING (patient_id) JOIN patient_profile USING (patient_id)
    WHERE confirmed AND birth_year IS NOT NULL
    GROUP BY patient_id, category, ROLLUP (patient_conditions.condition)
)
SELECT category, condition, count(*) AS patients, round(10 * sum(onset) / count(*)) / 10 AS mean_age,
       median(onset) AS median_age,
       round(1000 * count(*) FILTER (onset BETWEEN 0 AND 5) / count(*)) / 10 AS pct_0_5,
       round(1000 * count(*) FILTER (onset BETWEEN 6 AND 11) / count(*)) / 10 AS pct_6_11,
       round(1000 * count(*) FILTER (onset BETWEEN 12 AND 16) / count(*)) / 10 AS pct_12_16,
       round(1000 * count(*) FILTER (onset = 17) / count(*)) / 10 AS pct_17,
       round(1000 * count(*) FILTER (onset >= 18) / count(*)) / 10 AS pct_18_plus
FROM onsets
GROUP BY category, condition
