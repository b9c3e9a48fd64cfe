-- uses: unify_claims, study_claims, cohort_current, canonical_payers, patient_profile
SELECT coalesce(insurance_group, 'Unknown') AS insurance_group,
       CASE WHEN age < 18 THEN '<18' WHEN age >= 18 THEN '18+' ELSE 'Unknown' END AS age_group, count(*) AS claims,
       count(*) FILTER (feed || claim_id IN (SELECT feed || claim_id FROM study_claims WHERE label = 'legacy'))
           AS legacy_claims,
       coalesce(min(insurance_group) IN ('COMMERCIAL', 'MEDICAID', 'MEDICARE'), false) AS is_standard
FROM unify_claims
JOIN cohort_current USING (patient_id)
LEFT JOIN canonical_payers USING (plan_id)
LEFT JOIN patient_profile USING (patient_id)
WHERE result = 'PAID' AND claim_date BETWEEN DATE '2023-08-01' AND DATE '2025-12-31'
GROUP BY 1, 2
