WITH winners AS (
    SELECT entity_type, npi, a.parent_id, a.modified_at
    FROM (SELECT entity_type, npi, unnest(affiliations) AS a FROM registry_entities)
    WHERE npi IS NOT NULL AND a.parent_id IS NOT NULL AND a.status = 'A' AND a.relationship_type = '7356'
      AND (entity_type = 'HCP' AND a.hierarchy_type = 'HCP_HCO' OR entity_type = 'HCO' AND a.hierarchy_type = 'HCO_HCO')
    QUALIFY row_number() OVER (PARTITION BY entity_type, npi
        ORDER BY a.modified_at DESC NULLS LAST, a.status_updated_at DESC NULLS LAST, a.parent_id) = 1
)
SELECT w.entity_type, w.npi, w.parent_id, o.npi AS org_npi, o.org_name, w.modified_at
FROM winners w
LEFT JOIN registry_entities o ON o.entity_id = w.parent_id AND o.entity_type = 'HCO'
