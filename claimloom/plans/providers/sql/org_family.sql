-- uses: field_accounts
WITH orgs AS (
    SELECT *, coalesce(npi IN (SELECT npi FROM field_accounts WHERE tier = 1), false) AS is_seed
    FROM registry_entities WHERE entity_type = 'HCO'
)
SELECT h.entity_id AS top_parent_id, m.entity_id, m.npi, h.org_name AS parent_name, m.is_seed,
       count(*) OVER (PARTITION BY h.entity_id) AS family_size
FROM orgs h
JOIN orgs m ON h.entity_id IN (m.top_parent_id, m.immediate_parent_id, m.hospital_parent_id)
WHERE h.entity_id IN (SELECT top_parent_id FROM orgs WHERE is_seed)
  AND m.npi IN (SELECT npi FROM field_accounts UNION SELECT hco_npi FROM field_accounts)
