-- uses: unify_claims, claim_codes, data_cutoff
WITH dictionary AS (
    FROM code_lists WHERE list_name = 'condition' AND code_type = 'DX'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_id) = 1
), diagnoses AS (
    SELECT c.patient_id, c.claim_date, d.label, d.category,
           c.code IN (SELECT code FROM code_lists WHERE list_name = 'severity') AS severe
    FROM claim_codes c
    LEFT JOIN dictionary d ON d.code = c.code
    WHERE c.feed = 'medical' AND c.code_type = 'DX'
      AND c.claim_date BETWEEN DATE '2020-08-01' AND (SELECT cutoff FROM data_cutoff)
)
SELECT patient_id, if(count(DISTINCT claim_date) FILTER (severe) >= 2, 'Severe', 'Attenuated') AS severity,
       string_agg(DISTINCT label, ', ' ORDER BY label) AS conditions, count(DISTINCT label)::INTEGER AS condition_count,
       string_agg(DISTINCT category, ', ' ORDER BY category) AS categories,
       count(DISTINCT category)::INTEGER AS category_count
FROM (SELECT DISTINCT patient_id FROM unify_claims)
LEFT JOIN diagnoses USING (patient_id)
GROUP BY patient_id
