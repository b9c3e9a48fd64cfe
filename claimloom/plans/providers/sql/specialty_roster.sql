-- uses: best_affiliation, listed_providers, employer_details
WITH pharmacists AS (
    SELECT e.npi, e.last_name, coalesce(b.org_npi, p.hco_primary_npi) AS hco_npi,
           CASE WHEN b.org_npi IS NOT NULL THEN 'REGISTRY'
                WHEN p.hco_primary_npi IS NOT NULL THEN 'CLAIMS' END AS source
    FROM registry_entities e
    LEFT JOIN best_affiliation b ON b.npi = e.npi AND b.entity_type = 'HCP'
    LEFT JOIN listed_providers p ON p.npi = e.npi
    WHERE e.entity_type = 'HCP' AND e.npi IS NOT NULL AND e.specialty_code IN (
        SELECT code FROM code_lists WHERE list_name = 'specialty_code' AND label ILIKE '%pharmac%')
    QUALIFY row_number() OVER (PARTITION BY e.npi ORDER BY e.entity_id) = 1
)
SELECT *, (SELECT min(tier) FROM crm_accounts a WHERE a.npi = pharmacists.hco_npi) AS tier
FROM pharmacists
LEFT JOIN employer_details USING (hco_npi)
