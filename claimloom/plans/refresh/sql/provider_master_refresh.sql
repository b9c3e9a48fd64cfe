-- uses: provider_reference, field_accounts, best_affiliation, listed_providers, npi_crosswalk
WITH on_file AS (
    FROM field_accounts WHERE account_type = 'HCP' QUALIFY row_number() OVER (PARTITION BY npi ORDER BY account_id) = 1
), compared AS (
    SELECT r.npi, a.hco_npi AS old_hco_npi, r.hco_npi, coalesce(x.primary_npi, b.org_npi) AS registry_hco_npi,
           coalesce(y.primary_npi, p.hco_primary_npi) AS claims_hco_npi
    FROM provider_reference r
    LEFT JOIN on_file a ON a.npi = r.npi
    LEFT JOIN best_affiliation b ON b.npi = r.npi AND b.entity_type = 'HCP'
    LEFT JOIN listed_providers p ON p.npi = r.npi AND p.provider_type = 'INDIVIDUAL'
    LEFT JOIN npi_crosswalk x ON x.npi = b.org_npi
    LEFT JOIN npi_crosswalk y ON y.npi = p.hco_primary_npi
)
SELECT *,
       CASE WHEN hco_npi IS NULL THEN 'NONE' WHEN old_hco_npi IS NULL THEN 'FILLED'
            WHEN hco_npi = old_hco_npi THEN 'KEPT' ELSE 'REMAPPED' END AS change,
       CASE WHEN hco_npi IS NULL THEN NULL WHEN hco_npi = registry_hco_npi THEN 'REGISTRY'
            WHEN hco_npi = claims_hco_npi THEN 'CLAIMS' ELSE 'PREVIOUS' END AS confirmed_by
FROM compared
