-- uses: cohort_care, claim_codes
WITH firsts AS (
    SELECT patient_id, kind, npi, count(DISTINCT claim_date) AS visits,
           min(claim_date) AS first_visit, max(claim_date) AS last_visit
    FROM cohort_care
    WHERE npi IS NOT NULL
    GROUP BY patient_id, kind, npi
    QUALIFY row_number() OVER (PARTITION BY patient_id, kind ORDER BY min(claim_date), npi) = 1
)
SELECT f.*,
       string_agg(DISTINCT code, ',' ORDER BY code) FILTER (code_type = 'DX') AS dx_codes,
       string_agg(DISTINCT code, ',' ORDER BY code) FILTER (code_type = 'PROC') AS procedure_codes,
       string_agg(DISTINCT code, ',' ORDER BY code) FILTER (code_type = 'NDC') AS ndcs
FROM firsts f
LEFT JOIN claim_codes c ON c.patient_id = f.patient_id AND c.claim_date = f.first_visit AND c.result = 'PAID'
GROUP BY ALL
