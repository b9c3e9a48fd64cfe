-- uses: listed_providers, territory_map
SELECT p.npi, territory_id AS member_id, coalesce(region_id, 'Unknown') AS member_region
FROM listed_providers p
LEFT JOIN listed_providers o ON o.npi = p.hco_primary_npi
JOIN territory_map t ON t.zip5 = coalesce(o.zip5, p.zip5)
WHERE p.provider_type = 'INDIVIDUAL' AND territory_id IS NOT NULL
