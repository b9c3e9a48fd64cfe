-- uses: claim_codes
SELECT DISTINCT c.patient_id, l.category, l.label AS condition, c.claim_date
FROM claim_codes c
JOIN code_lists l ON l.list_name = 'condition' AND l.code_type = c.code_type AND l.code = c.code
WHERE c.result = 'PAID' AND c.code_type IN ('DX', 'PROC')
