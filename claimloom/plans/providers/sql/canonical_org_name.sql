-- uses: field_accounts, listed_providers
WITH typed AS (
    SELECT hco_npi, count(DISTINCT hco_name) AS variants, min(hco_name) AS lowest
    FROM field_accounts WHERE hco_npi IS NOT NULL GROUP BY hco_npi
)
SELECT hco_npi, coalesce(p.organization_name, lowest) AS name,
       CASE WHEN p.organization_name IS NOT NULL THEN 'CLAIMS' WHEN variants > 0 THEN 'CRM' END AS source, variants
FROM typed
LEFT JOIN listed_providers p ON p.npi = hco_npi AND p.provider_type = 'ORGANIZATION' AND variants > 1
