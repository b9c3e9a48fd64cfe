-- uses: study_claims
SELECT DISTINCT i.patient_id, i.index_date, s.claim_date
FROM (SELECT patient_id, min(claim_date) AS index_date FROM study_claims WHERE label = 'legacy' GROUP BY 1) i
JOIN study_claims s ON s.patient_id = i.patient_id
WHERE s.label = 'specific' AND s.claim_date BETWEEN i.index_date - 365 AND i.index_date
