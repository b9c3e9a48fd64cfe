-- uses: survey_responses, field_accounts
WITH reports AS (
    SELECT account_type = 'HCP' AS by_hcp, if(by_hcp, hco_npi, npi) AS org, answered_at,
           TRY_CAST(trim(answer, ' ') AS BIGINT) AS n
    FROM survey_responses JOIN field_accounts USING (account_id)
    WHERE question_id = 'Q_PATIENTS' AND regexp_full_match(trim(answer, ' '), '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY answered_at DESC, n DESC) = 1
)
SELECT org AS hco_npi, coalesce(sum(n) FILTER (by_hcp), 0)::BIGINT AS hcp_sum, count(*) FILTER (by_hcp) AS hcps,
       coalesce(first(n ORDER BY answered_at DESC, n DESC) FILTER (NOT by_hcp), 0) AS own_count,
       greatest(hcp_sum, own_count) AS final_count,
       CASE WHEN final_count = 0 THEN 'NO_DATA' WHEN hcp_sum = own_count THEN 'EQUAL'
            WHEN hcp_sum > own_count THEN 'HCP_SUM' ELSE 'HCO_SURVEY' END AS source
FROM reports
WHERE org IS NOT NULL
GROUP BY org
