SELECT p.entity_id, o.entity_id AS parent_id, o.org_name, p.specialty_code = o.specialty_code AS same_specialty,
       max(p.a.modified_at) AS modified_at
FROM (SELECT entity_id, specialty_code, unnest(affiliations) AS a FROM registry_entities WHERE entity_type = 'HCP') p
JOIN registry_entities o ON o.entity_id = p.a.parent_id AND o.entity_type = 'HCO'
WHERE p.a.hierarchy_type = 'HCP_HCO' AND p.a.status = 'A'
GROUP BY ALL
