WITH sought AS (
    SELECT account_id, trim(regexp_replace(lower(account_name), ' +', ' ', 'g'), ' ') AS name,
           split_part(name, ' ', 1) AS given, nullif(substr(name, len(given) + 2), '') AS rest
    FROM crm_accounts WHERE account_type = 'HCP' AND coalesce(npi, '') IN ('', '-') AND name <> ''
), listed AS (
    SELECT DISTINCT npi, trim(regexp_replace(lower(COLUMNS(['first_name', 'last_name'])), ' +', ' ', 'g'), ' ')
    FROM providers WHERE provider_type = 'INDIVIDUAL'
)
SELECT account_id, given, rest, npi, first_name, last_name
FROM sought, listed
WHERE contains(first_name, given) OR coalesce(rest, given) = last_name
