-- uses: listed_providers, field_accounts, best_affiliation, npi_crosswalk, employer_details, territory_map
WITH on_file AS (
    FROM field_accounts WHERE account_type = 'HCP' AND npi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY npi ORDER BY account_id) = 1
), employed AS (
    SELECT n.npi, coalesce(x.primary_npi, a.hco_npi, b.org_npi, p.hco_primary_npi) AS hco_npi,
           CASE WHEN a.hco_npi IS NOT NULL THEN 'CRM' WHEN b.org_npi IS NOT NULL THEN 'REGISTRY'
                WHEN p.hco_primary_npi IS NOT NULL THEN 'CLAIMS' END AS hco_source,
           coalesce(a.zip5, p.zip5) AS hcp_zip
    FROM (SELECT npi FROM providers WHERE provider_type = 'INDIVIDUAL' UNION SELECT npi FROM on_file) n
    LEFT JOIN on_file a ON a.npi = n.npi
    LEFT JOIN best_affiliation b ON b.npi = n.npi AND b.entity_type = 'HCP'
    LEFT JOIN listed_providers p ON p.npi = n.npi
    LEFT JOIN npi_crosswalk x ON x.npi = coalesce(a.hco_npi, b.org_npi, p.hco_primary_npi)
)
SELECT npi, hco_npi, hco_source, hco_name, hco_address, hco_zip, hcp_zip, territory_id,
       coalesce(npi IN (SELECT npi FROM field_accounts WHERE account_type = 'HCP' AND is_target), false) AS hcp_target,
       coalesce(hco_npi IN (SELECT coalesce(primary_npi, npi) FROM field_accounts LEFT JOIN npi_crosswalk USING (npi)
                            WHERE account_type <> 'HCP' AND is_target), false) AS hco_target
FROM employed
LEFT JOIN employer_details USING (hco_npi)
LEFT JOIN territory_map ON zip5 = coalesce(hco_zip, hcp_zip)
