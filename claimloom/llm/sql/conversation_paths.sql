SELECT conv_id, list({role: role, text: text} ORDER BY turn NULLS FIRST, sha256(length(role) || ':' || role || text)) AS path
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
GROUP BY conv_id
