-- uses: study_claims, data_cutoff
SELECT plan_id, count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (started >= date_trunc('quarter', cutoff)) AS new_in_quarter,
       count(DISTINCT patient_id) FILTER (started >= date_trunc('month', cutoff)) AS new_in_month
FROM (SELECT *, min(claim_date) OVER (PARTITION BY patient_id) AS started FROM study_claims WHERE kind = 'TX'),
     data_cutoff
WHERE in_short AND plan_id IS NOT NULL
GROUP BY plan_id
