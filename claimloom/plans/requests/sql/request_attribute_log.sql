-- uses: request_control_table
WITH latest AS (
    FROM (SELECT request_id, modified_at, ingestion_date, unnest(request_lines) AS l,
                 generate_subscripts(request_lines, 1) AS slot FROM change_requests)
    WHERE l.line_id IS NOT NULL AND l.modified_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, l.line_id
        ORDER BY l.modified_at DESC, modified_at DESC NULLS LAST, ingestion_date DESC, slot DESC) = 1
), rules AS (
    SELECT category, code, arg_min(label, entry_id) AS route FROM code_lists WHERE list_name = 'routing' GROUP BY ALL
)
SELECT request_id, l.line_id, l.field_name, l.old_value, l.new_value, l.note, l.modified_at AS updated_at, route,
       CASE route WHEN 'Auto_Approve' THEN 'MERGED'
            WHEN 'Steward_Review' THEN CASE l.review WHEN 'Steward_Approved' THEN 'MERGED'
                                            WHEN 'Steward_Rejected' THEN l.review ELSE 'PENDING_STEWARD' END
            ELSE route END AS status
FROM latest
LEFT JOIN request_control_table USING (request_id)
LEFT JOIN rules ON category = entity_type AND code = l.field_name
