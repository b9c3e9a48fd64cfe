-- uses: field_accounts, listed_providers, territory_map
WITH called AS (
    SELECT account_id, unnest(calls) AS c FROM crm_accounts
), targets AS (
    FROM (SELECT account_id, unnest(survey_targets) AS t FROM crm_accounts) WHERE t.target_id IS NOT NULL
), latest AS (
    FROM targets WHERE t.modified_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY t.modified_at DESC, t.target_id) = 1
)
SELECT a.account_id, a.npi, coalesce(a.zip5, p.zip5) AS zip, m.territory_id,
       a.account_id IN (SELECT account_id FROM called
                        WHERE c.call_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS engaged,
       a.account_id IN (SELECT account_id FROM targets) AS profiled,
       l.t.target_id AS latest_target_id, l.t.modified_at AS surveyed_at,
       a.npi IS NOT NULL AND p.npi IS NULL AND a.account_id IN (
           SELECT account_id FROM called
           WHERE c.status = 'submitted' AND c.attendee_type = 'person'
             AND c.call_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-30') AS called_unlisted
FROM field_accounts a
LEFT JOIN listed_providers p
       ON p.npi = a.npi AND p.provider_type = if(a.account_type = 'HCP', 'INDIVIDUAL', 'ORGANIZATION')
LEFT JOIN territory_map m ON m.zip5 = coalesce(a.zip5, p.zip5)
LEFT JOIN latest l ON l.account_id = a.account_id
