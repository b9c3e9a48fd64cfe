WITH named AS (
    SELECT DISTINCT npi,
           trim(regexp_replace(regexp_replace(lower(organization_name), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g')) AS name
    FROM providers WHERE provider_type = 'ORGANIZATION'
), keywords AS (
    SELECT trim(regexp_replace(regexp_replace(lower(code), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g')) AS word,
           label, entry_id
    FROM code_lists WHERE list_name = 'alias' AND word <> ''
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY entry_id) = 1
)
SELECT npi, coalesce(word, '') AS keyword, label AS system_name,
       coalesce(contains(' ' || name || ' ', ' ' || word || ' '), false) AS whole_word,
       whole_word AND row_number() OVER (PARTITION BY npi
           ORDER BY whole_word DESC, len(word) DESC, entry_id) = 1 AS is_best
FROM named
LEFT JOIN keywords ON contains(name, word)
