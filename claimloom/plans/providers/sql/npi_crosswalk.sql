-- uses: first_entries
WITH ids AS (
    SELECT entity_id, n.npi, n.is_displayed
    FROM (SELECT entity_id, unnest(npis) AS n FROM registry_entities WHERE entity_type = 'HCO')
    WHERE n.npi NOT IN ('', '-')
), shown AS (
    SELECT a.npi, min(b.npi) AS displayed FROM ids a JOIN ids b USING (entity_id) WHERE b.is_displayed GROUP BY a.npi
), overrides AS (
    SELECT code, label FROM first_entries WHERE list_name = 'npi_override'
)
SELECT n.npi, coalesce(s.displayed, o.label, n.npi) AS primary_npi, o.code IS NOT NULL AS overridden
FROM (SELECT npi FROM ids UNION SELECT code FROM overrides) n
LEFT JOIN overrides o ON o.code = n.npi
LEFT JOIN shown s ON s.npi = coalesce(o.label, n.npi)
