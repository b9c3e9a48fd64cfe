-- uses: unify_claims, study_claims, data_cutoff, first_entries
SELECT c.procedure_code, d.label AS description, count(DISTINCT c.patient_id) AS patients, count(*) AS claims
FROM unify_claims c
LEFT JOIN first_entries d ON d.list_name = 'procedure' AND d.code = c.procedure_code
WHERE c.procedure_code LIKE 'J%' AND c.claim_date BETWEEN DATE '2020-08-01' AND (SELECT cutoff FROM data_cutoff)
  AND c.patient_id IN (
      SELECT patient_id FROM study_claims WHERE in_long AND label = 'specific'
      EXCEPT SELECT patient_id FROM study_claims WHERE in_long AND kind = 'TX')
GROUP BY 1, 2
