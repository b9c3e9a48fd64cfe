WITH alignment AS (
    SELECT *, lpad(nullif(left(regexp_replace(zipcode, '[^0-9]', '', 'g'), 5), ''), 5, '0') AS zip5 FROM zip_territory
), pairs AS (
    SELECT 'zip_state' AS check_name, zip5 AS k, state AS v FROM alignment
    UNION ALL SELECT 'zip_territory', zip5, territory_id FROM alignment
    UNION ALL SELECT 'territory_region', territory_id, region_id FROM alignment
    UNION ALL SELECT 'npi_account', npi, account_id::VARCHAR FROM crm_accounts
    UNION ALL SELECT 'hco_npi_name', hco_npi, hco_name FROM crm_accounts
    UNION ALL SELECT 'org_parent', account_name, hco_name FROM crm_accounts WHERE account_type <> 'HCP'
)
SELECT check_name, k AS key_value, count(DISTINCT v) AS value_count, min(v) AS lowest_value, max(v) AS highest_value
FROM (SELECT check_name, lower(trim(k, ' ')) AS k, lower(trim(v, ' ')) AS v FROM pairs)
WHERE k NOT IN ('', '-') AND v NOT IN ('', '-')
GROUP BY check_name, k
HAVING value_count > 1
