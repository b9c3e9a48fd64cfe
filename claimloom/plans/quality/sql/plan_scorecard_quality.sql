-- uses: plan_scorecard
WITH counts AS (
    SELECT count(*) AS checked, 0::BIGINT AS BASE_ROW_COUNT, count(*) FILTER (copies > 1) AS DUPLICATE_GRAIN,
           count(*) FILTER (payer IS NULL) AS MISSING_PAYER,
           count(*) FILTER (lives > 0 AND payer_rank = 0) AS MISSING_PAYER_RANK,
           count(*) FILTER (patients > lives) AS PATIENTS_LE_LIVES,
           count(*) FILTER (paid + rejected + reversed > fills) AS RESULTS_LE_FILLS,
           count(*) FILTER (rejection_rate NOT BETWEEN 0 AND 1) AS RATE_BOUNDS
    FROM (SELECT *, count(*) OVER (PARTITION BY plan_id) AS copies FROM plan_scorecard)
)
SELECT check_name,
       CASE WHEN check_name = 'BASE_ROW_COUNT' THEN 'INFO' WHEN failed = 0 THEN 'PASS'
            WHEN check_name = 'MISSING_PAYER_RANK' THEN 'WARN' ELSE 'FAIL' END AS status,
       failed, checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked) INTO NAME check_name VALUE failed)
