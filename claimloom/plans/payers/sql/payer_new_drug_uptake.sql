-- uses: spine_by_level, study_claims, data_cutoff
WITH starts AS (
    SELECT patient_id, min(claim_date) AS started FROM study_claims WHERE kind = 'NEW' AND in_long GROUP BY patient_id
)
SELECT level, territory_id, payer, count(*) AS patients, count(*) FILTER (age < 5) AS aged_under_5,
       count(*) FILTER (age BETWEEN 5 AND 10) AS aged_5_10, count(*) FILTER (age BETWEEN 11 AND 16) AS aged_11_16,
       count(*) FILTER (age >= 17) AS aged_17_plus,
       count(*) FILTER (latest_therapy IN ('legacy', 'support')) AS on_legacy, count(started) AS started_new,
       count(*) FILTER (age < 17 AND started >= cutoff - INTERVAL 1 MONTH) AS young_starts_1m,
       count(*) FILTER (age < 17 AND started >= cutoff - INTERVAL 3 MONTH) AS young_starts_3m
FROM spine_by_level LEFT JOIN starts USING (patient_id), data_cutoff
GROUP BY level, territory_id, payer
