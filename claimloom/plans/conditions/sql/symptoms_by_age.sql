-- uses: claim_codes, patient_profile
SELECT c.patient_id, (year(c.claim_date) - p.birth_year)::INTEGER AS age, l.label AS condition,
       count(DISTINCT c.code) AS codes
FROM claim_codes c
JOIN code_lists l ON l.list_name = 'condition' AND l.code_type = 'DX' AND l.code = c.code
JOIN patient_profile p ON p.patient_id = c.patient_id
WHERE c.feed = 'medical' AND c.code_type = 'DX' AND p.birth_year IS NOT NULL
GROUP BY 1, 2, 3
