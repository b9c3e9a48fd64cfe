-- uses: study_claims, cohort_current
SELECT * FROM study_claims
WHERE in_long AND kind IN ('DX', 'TX') AND patient_id IN (SELECT patient_id FROM cohort_current)
