SELECT entity_id, slot, a.line_1, a.city, a.modified_at,
       lpad(nullif(left(regexp_replace(a.postal_code, '[^0-9]', '', 'g'), 5), ''), 5, '0') AS zip5,
       a.record_state = 'VALID' AND a.address_status IN ('A', 'DS')
           AND a.verification_status NOT IN ('NS', 'U') AS usable
FROM (SELECT entity_id, unnest(addresses) AS a, generate_subscripts(addresses, 1) AS slot FROM registry_entities)
