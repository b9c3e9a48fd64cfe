WITH RECURSIVE orgs AS (
    SELECT entity_id, npi, immediate_parent_id FROM registry_entities WHERE entity_type = 'HCO'
), families AS (
    SELECT entity_id AS head, entity_id AS member, npi, 0 AS links FROM orgs
    UNION ALL
    SELECT f.head, o.entity_id, o.npi, f.links + 1
    FROM families f JOIN orgs o ON o.immediate_parent_id = f.member
    WHERE o.entity_id <> f.head
)
SELECT head AS entity_id, count(DISTINCT member) - 1 AS descendants, max(links) AS depth,
       count(DISTINCT patient_id) AS patients
FROM families
LEFT JOIN (SELECT DISTINCT billing_npi, patient_id FROM medical_events) ON billing_npi = npi
GROUP BY head
