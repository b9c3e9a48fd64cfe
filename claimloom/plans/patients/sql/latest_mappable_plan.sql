-- uses: study_claims, canonical_payers
SELECT patient_id, plan_id, payer, claim_date, feed, claim_id
FROM study_claims
LEFT JOIN canonical_payers USING (plan_id)
WHERE in_short AND kind = 'TX' AND plan_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY payer IS NULL, claim_date DESC, feed = 'medical', claim_id DESC) = 1
