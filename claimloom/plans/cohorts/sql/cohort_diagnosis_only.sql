-- uses: claim_codes, patient_profile
WITH diagnoses AS (FROM claim_codes WHERE code_type = 'DX' AND result = 'PAID')
SELECT 'related' AS cohort, patient_id, count(DISTINCT claim_date) AS dx_dates, min(claim_date) AS first_date
FROM diagnoses
WHERE code = 'E7622' AND claim_date BETWEEN DATE '2020-08-01' AND DATE '2025-07-31'
  AND patient_id IN (SELECT patient_id FROM patient_profile WHERE age <= 20)
GROUP BY patient_id
HAVING count(DISTINCT claim_date) >= 3
UNION ALL
SELECT 'unspecific_only', patient_id, count(DISTINCT claim_date), min(claim_date)
FROM diagnoses
WHERE code = 'E763' AND feed = 'medical'
  AND patient_id NOT IN (SELECT patient_id FROM diagnoses WHERE code = 'E761' AND feed = 'medical')
GROUP BY patient_id
HAVING count(DISTINCT claim_date) >= 2
