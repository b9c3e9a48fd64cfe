-- uses: registry_addresses, listed_providers
SELECT e.npi, CASE WHEN a.zip5 IS NOT NULL THEN a.line_1 WHEN p.zip5 IS NOT NULL THEN p.address END AS address,
       coalesce(a.zip5, p.zip5) AS zip,
       CASE WHEN a.zip5 IS NOT NULL THEN 'REGISTRY' WHEN p.zip5 IS NOT NULL THEN 'CLAIMS' END AS source,
       coalesce(a.zip5 = p.zip5, false) AS sources_agree
FROM registry_entities e
LEFT JOIN registry_addresses a ON a.entity_id = e.entity_id AND a.usable AND a.zip5 IS NOT NULL
LEFT JOIN listed_providers p ON p.npi = e.npi AND p.provider_type = 'INDIVIDUAL'
WHERE e.entity_type = 'HCP' AND e.npi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY e.npi ORDER BY sources_agree DESC, a.modified_at DESC NULLS LAST, a.zip5, a.line_1) = 1
