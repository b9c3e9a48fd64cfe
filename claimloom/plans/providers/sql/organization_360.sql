-- uses: provider_reference, organization_master, territory_map
-- uses: primary_provider, survey_patient_counts, account_engagement
WITH staffed AS (
    SELECT r.hco_npi, r.hco_name, r.hco_zip, r.hco_target, count(DISTINCT r.npi) AS hcps,
           count(DISTINCT r.npi) FILTER (r.hcp_target) AS target_hcps, count(p.patient_id) AS claim_patients
    FROM provider_reference r
    LEFT JOIN primary_provider p ON p.primary_npi = r.npi
    WHERE r.hco_npi IS NOT NULL
    GROUP BY ALL
)
SELECT s.hco_npi, s.hco_name, s.hco_zip, s.hco_target, t.territory_id, m.org_type, m.parent_npi, m.parent_name,
       m.dea_number, s.hcps, s.target_hcps, s.claim_patients, c.final_count AS survey_patients,
       EXISTS (FROM account_engagement e WHERE e.npi = s.hco_npi AND e.engaged) AS engaged,
       EXISTS (FROM account_engagement e WHERE e.npi = s.hco_npi AND e.profiled) AS profiled
FROM staffed s
LEFT JOIN territory_map t ON t.zip5 = s.hco_zip
LEFT JOIN organization_master m ON m.npi = s.hco_npi AND m.is_main
LEFT JOIN survey_patient_counts c ON c.hco_npi = s.hco_npi
