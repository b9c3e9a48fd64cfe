-- uses: organization_master, field_accounts, listed_providers, first_entries
WITH records AS (
    SELECT 'crm' AS source, account_id::VARCHAR AS source_id, account_name AS name, address, zip5 AS zip
    FROM field_accounts WHERE account_type <> 'HCP'
    UNION ALL
    SELECT 'claims', npi, organization_name, address, zip5 FROM listed_providers WHERE provider_type = 'ORGANIZATION'
    UNION ALL SELECT 'registry', entity_id, name, address, zip FROM organization_master
    UNION ALL SELECT 'parent', entry_id::VARCHAR, code, label, NULL FROM code_lists WHERE list_name = 'parent'
), split_up AS (
    SELECT source, source_id, zip,
           regexp_extract_all(replace(strip_accents(lower(coalesce(COLUMNS(['name', 'address']), ''))), '&', ' and '),
                              '[a-z0-9]+')
    FROM records
), kept AS (
    SELECT source, source_id, zip, list_filter(name, lambda w: w NOT IN ('llc', 'inc', 'corp', 'co', 'ltd')) AS name,
           regexp_extract_all(regexp_replace(array_to_string(address, ' '),
               '\b(suite|ste|unit|apt|floor|flr|bldg|building)( [a-z0-9]+|$)', '', 'g'), '[a-z0-9]+') AS address
    FROM split_up
), dictionary AS (
    SELECT map(list(list_name || ' ' || code), list(label)) AS expansions
    FROM first_entries WHERE list_name IN ('name_word', 'street_word')
)
SELECT source, source_id,
       coalesce(array_to_string([coalesce(expansions['name_word ' || w], w) FOR w IN name], ' '), '') AS clean_name,
       coalesce(array_to_string([coalesce(expansions['street_word ' || w], w) FOR w IN address], ' '), '')
           AS clean_address,
       zip
FROM kept, dictionary
