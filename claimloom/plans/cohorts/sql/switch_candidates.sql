-- uses: unify_claims, study_claims, cohort_current
SELECT patient_id, string_agg(DISTINCT procedure_code, ',' ORDER BY procedure_code) AS other_codes,
       min(claim_date) AS first_other_date
FROM unify_claims
WHERE year(claim_date) = 2026 AND procedure_code LIKE 'J%' AND procedure_code <> 'J1743'
  AND patient_id IN (SELECT patient_id FROM cohort_current)
  AND patient_id IN (SELECT patient_id FROM study_claims WHERE feed = 'medical' AND label = 'legacy')
GROUP BY patient_id
