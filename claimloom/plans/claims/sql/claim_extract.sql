-- uses: unify_claims, claim_codes, data_cutoff, cohort_two_tier, patient_profile, provider_directory, first_entries
WITH hits AS (
    SELECT c.feed, c.claim_id, bool_or(c.code_type = 'NDC') AS drug, bool_or(c.code_type = 'PROC') AS proc,
           bool_or(l.label = 'legacy') AS legacy
    FROM claim_codes c
    JOIN code_lists l ON l.list_name = 'study' AND l.code_type = c.code_type AND l.code = c.code
    WHERE c.code_type <> 'DX' AND l.label IN ('legacy', 'support')
    GROUP BY 1, 2
)
SELECT c.feed, c.claim_id, c.patient_id, c.claim_date, c.result, c.procedure_code,
       CASE WHEN h.drug AND h.proc THEN 'BOTH' WHEN h.drug THEN 'DRUG' ELSE 'PROCEDURE' END AS code_type,
       if(h.legacy, 'legacy', 'support') AS therapy, p.age, p.state, c.npi, d.name AS hcp_name,
       o.organization_name AS hco_name, if(c.feed = 'pharmacy', 'Pharmacy', coalesce(s.label, 'Unknown')) AS site
FROM unify_claims c
JOIN hits h ON h.feed = c.feed AND h.claim_id = c.claim_id
LEFT JOIN patient_profile p ON p.patient_id = c.patient_id
LEFT JOIN provider_directory d ON d.npi = c.npi
LEFT JOIN (SELECT DISTINCT npi, organization_name FROM providers WHERE provider_type = 'ORGANIZATION') o
       ON o.npi = c.org_npi
LEFT JOIN first_entries s ON s.list_name = 'place' AND s.code = c.place::VARCHAR
WHERE c.claim_date BETWEEN DATE '2023-01-01' AND (SELECT cutoff FROM data_cutoff)
  AND c.patient_id IN (SELECT patient_id FROM cohort_two_tier WHERE tier IS NOT NULL)
