-- uses: cleaned_records
WITH pairs AS (
    SELECT a.source_id::BIGINT AS account_id, r.source_id AS entity_id,
           1 - levenshtein(a.clean_name, r.clean_name) / greatest(len(a.clean_name), len(r.clean_name)) AS name_score,
           CASE WHEN a.clean_address <> '' AND r.clean_address <> '' THEN
               1 - levenshtein(a.clean_address, r.clean_address) / greatest(len(a.clean_address), len(r.clean_address))
           END AS address_score
    FROM (FROM cleaned_records WHERE source = 'crm' AND clean_name <> '') a
    JOIN (FROM cleaned_records WHERE source = 'registry' AND clean_name <> '') r
      ON a.zip = r.zip OR a.zip IS NULL AND left(a.clean_name, 6) = left(r.clean_name, 6)
)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY name_score DESC, coalesce(address_score, 0) DESC, entity_id)::INTEGER AS rank,
       entity_id, name_score, address_score
FROM pairs
WHERE name_score >= 0.8 AND coalesce(address_score, 1) >= 0.8
QUALIFY rank <= 3
