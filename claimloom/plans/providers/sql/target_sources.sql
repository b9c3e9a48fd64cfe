-- uses: provider_reference, field_accounts, npi_crosswalk
WITH listings AS (
    SELECT npi AS typed, coalesce(primary_npi, npi) AS meant
    FROM field_accounts LEFT JOIN npi_crosswalk USING (npi) WHERE account_type <> 'HCP' AND is_target
)
SELECT npi, hco_npi,
       CASE WHEN hcp_target THEN 'TARGET_LIST'
            WHEN npi IN (SELECT npi FROM field_accounts WHERE account_type = 'HCP' AND is_leader) THEN 'PRIORITY_LIST'
            ELSE 'BROAD_LIST' END AS source_list,
       CASE WHEN hco_npi IN (SELECT meant FROM listings WHERE typed = meant) THEN 'DIRECT'
            WHEN hco_npi IN (SELECT meant FROM listings) THEN 'SECONDARY' ELSE 'NONE' END AS hco_listed
FROM provider_reference
