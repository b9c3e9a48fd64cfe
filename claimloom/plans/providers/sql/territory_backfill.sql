-- uses: provider_reference, listed_providers, territory_map
SELECT r.npi, coalesce(r.territory_id, own.territory_id, feed.territory_id) AS territory_id,
       CASE WHEN r.territory_id IS NOT NULL THEN 'STORED' WHEN own.territory_id IS NOT NULL THEN 'HCP_ZIP'
            WHEN feed.territory_id IS NOT NULL THEN 'CLAIMS_ZIP' ELSE 'NONE' END AS source
FROM provider_reference r
LEFT JOIN listed_providers p ON p.npi = r.npi
LEFT JOIN territory_map own ON own.zip5 = r.hcp_zip
LEFT JOIN territory_map feed ON feed.zip5 = p.zip5
