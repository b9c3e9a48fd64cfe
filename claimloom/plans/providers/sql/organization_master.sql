-- uses: registry_addresses, first_entries
WITH orgs AS (
    FROM registry_entities WHERE entity_type = 'HCO'
), owners AS (
    SELECT entity_id, {'npi': npi, 'name': org_name} AS owner FROM orgs WHERE npi IS NOT NULL
), located AS (
    FROM registry_addresses WHERE usable
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY modified_at DESC NULLS LAST, slot) = 1
), licensed AS (
    SELECT entity_id, first(l.license_number ORDER BY l.record_state IS DISTINCT FROM 'VALID',
               l.updated_at DESC NULLS LAST, l.expires_on DESC NULLS LAST, l.license_number) AS dea_number
    FROM (SELECT entity_id, unnest(licenses) AS l FROM orgs)
    WHERE l.license_type = 'DEA' AND l.status = 'A' AND l.license_number IS NOT NULL
    GROUP BY entity_id
)
SELECT o.entity_id, o.npi, o.org_name AS name, t.label AS org_type,
       o.npi IS NOT NULL AND o.entity_id = min(o.entity_id) OVER (PARTITION BY o.npi) AS is_main,
       a.line_1 AS address, a.zip5 AS zip, coalesce(p1.owner, p2.owner, p3.owner).npi AS parent_npi,
       coalesce(p1.owner, p2.owner, p3.owner).name AS parent_name, l.dea_number
FROM orgs o
LEFT JOIN first_entries t ON t.list_name = 'org_type' AND t.code = o.org_type
LEFT JOIN located a ON a.entity_id = o.entity_id
LEFT JOIN licensed l ON l.entity_id = o.entity_id
LEFT JOIN owners p1 ON p1.entity_id = o.top_parent_id
LEFT JOIN owners p2 ON p2.entity_id = o.immediate_parent_id
LEFT JOIN owners p3 ON p3.entity_id = o.hospital_parent_id
