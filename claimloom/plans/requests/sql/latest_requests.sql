-- uses: first_entries
SELECT c.*, coalesce(t.label, c.entity_type_code) AS entity_type
FROM change_requests c
LEFT JOIN first_entries t ON t.list_name = 'entity_type' AND t.code = c.entity_type_code
WHERE c.modified_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY c.modified_at DESC, c.ingestion_date DESC) = 1
