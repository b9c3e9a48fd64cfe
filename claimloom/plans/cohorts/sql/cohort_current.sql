-- uses: study_claims
SELECT patient_id, count(DISTINCT claim_date) FILTER (label = 'specific') AS specific_dates,
       bool_or(label = 'legacy') AS ever_legacy, max(claim_date) FILTER (kind = 'TX') AS last_tx_date
FROM study_claims
GROUP BY patient_id
HAVING (specific_dates >= 2 OR ever_legacy) AND last_tx_date >= DATE '2023-08-01'
