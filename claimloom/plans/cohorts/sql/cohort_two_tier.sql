-- uses: study_claims
WITH evidence AS (
    SELECT *, claim_date BETWEEN DATE '2020-08-01' AND DATE '2025-07-31' AS was_long,
           claim_date BETWEEN DATE '2023-08-01' AND DATE '2025-07-31' AS was_short
    FROM study_claims
)
SELECT patient_id,
       count(DISTINCT claim_date) FILTER (in_long AND label = 'specific') AS specific_dates,
       count(DISTINCT claim_date) FILTER (in_long AND label = 'unspecific') AS unspecific_dates,
       bool_or(in_short AND label = 'legacy') AS legacy_tx,
       CASE WHEN specific_dates >= 2 AND bool_or(in_short AND kind = 'TX') THEN 'Specified'
            WHEN unspecific_dates >= 2 AND legacy_tx THEN 'Incremental' END AS tier,
       CASE WHEN count(DISTINCT claim_date) FILTER (was_long AND label = 'specific') >= 2
                 AND bool_or(was_short AND kind = 'TX') THEN 'Specified'
            WHEN count(DISTINCT claim_date) FILTER (was_long AND label = 'unspecific') >= 2
                 AND bool_or(was_short AND label = 'legacy') THEN 'Incremental' END AS earlier_tier
FROM evidence
GROUP BY patient_id
HAVING tier IS NOT NULL OR earlier_tier IS NOT NULL
