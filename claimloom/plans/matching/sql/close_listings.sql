-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
WITH listings AS (
    SELECT DISTINCT npi, lower(trim(address, ' ')) AS place, lower(trim(organization_name, ' ')) AS name
    FROM providers WHERE provider_type = 'ORGANIZATION' AND place <> '' AND name <> ''
), pairs AS (
    SELECT place, a.npi AS npi_a, b.npi AS npi_b, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS alphabet,
           array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS bytes
    FROM listings a JOIN listings b USING (place)
)
SELECT place AS address, npi_a, npi_b, name_a, name_b,
       levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes))::INTEGER AS distance
FROM pairs
WHERE distance <= 3
