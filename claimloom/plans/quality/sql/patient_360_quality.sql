-- uses: patient_360
WITH offences AS (
    UNPIVOT (
        SELECT (SELECT count(*) FROM (SELECT 1 FROM patient_360 GROUP BY patient_id HAVING count(*) > 1))
                   AS PATIENT_ID_UNIQUENESS,
               count(*) FILTER (first_dx_date IS NULL OR latest_claim_date IS NULL) AS MANDATORY_FIELDS_NOT_NULL,
               count(*) FILTER (first_tx_after_dx < first_dx_date) AS DX_BEFORE_TX,
               count(*) FILTER (latest_tx_date > latest_claim_date) AS LATEST_TX_AFTER_CLAIM,
               count(*) FILTER (coalesce(gender, '') NOT IN ('M', 'F', 'U')) AS PATIENT_GENDER_DOMAIN
        FROM patient_360)
    ON COLUMNS(*) INTO NAME check_name VALUE failed_rows
)
SELECT check_name,
       CASE WHEN failed_rows = 0 THEN 'PASS' WHEN check_name = 'PATIENT_GENDER_DOMAIN' THEN 'WARN'
            ELSE 'FAIL' END AS status,
       failed_rows, (SELECT count(*) FROM patient_360) AS total_rows
FROM offences
UNION ALL SELECT 'ROW_COUNT_NON_ZERO', if(count(*) > 0, 'PASS', 'FAIL'), 0, count(*) FROM patient_360
UNION ALL
SELECT 'LATEST_CLAIM_FRESHNESS', if(max(latest_claim_date) >= DATE '2026-07-16', 'PASS', 'WARN'), 0, count(*)
FROM patient_360
UNION ALL SELECT 'BASE_ROW_COUNT', 'INFO', 0, count(*) FROM patient_360
UNION ALL SELECT 'SEVERITY_DIST_' || severity, 'INFO', 0, count(*) FROM patient_360 GROUP BY severity
