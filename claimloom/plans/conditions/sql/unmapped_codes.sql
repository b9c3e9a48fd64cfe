-- uses: claim_codes, cohort_current
SELECT code, count(DISTINCT patient_id) AS patients, count(*) AS claims
FROM claim_codes JOIN cohort_current USING (patient_id)
WHERE result = 'PAID' AND code_type = 'DX'
  AND code NOT IN (SELECT code FROM code_lists WHERE list_name = 'condition' AND code_type = 'DX')
GROUP BY code
