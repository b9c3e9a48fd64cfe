WITH documents_read AS (
    SELECT DISTINCT npi, TRY_CAST(public_record AS JSON) AS body FROM providers WHERE public_record IS NOT NULL
), objects AS (
    SELECT npi, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS doc FROM documents_read
), picked AS (
    SELECT *,
           list_filter(json_extract(doc, '$.addresses[*]'),
                       lambda a: upper(json_extract_string(a, '$.address_purpose')) = 'LOCATION')[1] AS site,
           list_filter(json_extract(doc, '$.taxonomies[*]'),
                       lambda t: json_extract(t, '$.primary')::VARCHAR = 'true')[1] AS main
    FROM objects
)
SELECT npi, doc IS NOT NULL AS parsed, json_extract_string(doc, '$.basic.first_name') AS first_name,
       json_extract_string(doc, '$.basic.last_name') AS last_name,
       json_extract_string(doc, '$.basic.credential') AS credential,
       json_extract_string(site, '$.address_1') AS address_1, json_extract_string(site, '$.postal_code') AS postal_code,
       json_extract_string(coalesce(main, json_extract(doc, '$.taxonomies[0]')), '$.code') AS taxonomy_code,
       CASE WHEN parsed THEN coalesce(json_array_length(doc, '$.addresses'), 0) END::INTEGER AS address_count,
       CASE WHEN parsed THEN coalesce(json_array_length(doc, '$.taxonomies'), 0) END::INTEGER AS taxonomy_count,
       CASE WHEN parsed THEN coalesce(json_array_length(doc, '$.identifiers'), 0) END::INTEGER AS identifier_count
FROM picked
