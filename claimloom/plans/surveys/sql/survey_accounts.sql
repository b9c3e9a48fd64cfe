-- uses: survey_responses, field_accounts, account_engagement, provider_reference
SELECT a.account_id, a.account_type, e.latest_target_id AS target_id, e.surveyed_at,
       (SELECT count(DISTINCT question_id) FROM survey_responses s
        WHERE s.account_id = a.account_id AND s.target_id = e.latest_target_id AND s.answer IS NOT NULL) AS answered,
       coalesce(a.hco_npi, r.hco_npi) AS parent_npi, if(a.hco_npi IS NULL, r.hco_name, a.hco_name) AS parent_name,
       e.zip, e.territory_id
FROM field_accounts a
JOIN account_engagement e ON e.account_id = a.account_id
LEFT JOIN provider_reference r ON r.npi = a.npi
WHERE e.latest_target_id IS NOT NULL
