-- uses: claim_codes, patient_conditions
WITH phenotype AS (
    SELECT patient_id FROM patient_conditions WHERE condition = 'developmental_delay'
    INTERSECT SELECT patient_id FROM patient_conditions WHERE condition = 'hearing_loss'
)
SELECT code_type, code, count(DISTINCT patient_id) AS patients,
       100 * count(DISTINCT patient_id) / (SELECT count(*) FROM phenotype) AS pct
FROM claim_codes JOIN phenotype USING (patient_id)
WHERE result = 'PAID'
GROUP BY code_type, code
