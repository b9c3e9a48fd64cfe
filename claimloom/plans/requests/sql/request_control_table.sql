-- uses: latest_requests
SELECT request_id, request_name, entity_type, request_type, status,
       created_at AS submitted_at, modified_at AS updated_at, modified_by AS updated_by
FROM latest_requests
