-- uses: payer_provider_detail
WITH sides AS (
    SELECT level, territory_id, payer, account_type, sum(patients) AS patients, sum(claims) AS claims,
           sum(denials) AS denials, max(last_tx_date) AS last_tx_date
    FROM payer_provider_detail GROUP BY ALL
), counts AS (
    SELECT count(*) AS checked, count(*) FILTER (p.patients <> o.patients) AS HCP_HCO_PATIENTS_MATCH,
           count(*) FILTER (p.claims <> o.claims) AS HCP_HCO_CLAIMS_MATCH,
           count(*) FILTER (p.denials <> o.denials) AS HCP_HCO_DENIALS_MATCH,
           count(*) FILTER (p.last_tx_date IS DISTINCT FROM o.last_tx_date) AS HCP_HCO_LAST_DATE_MATCH
    FROM (FROM sides WHERE account_type = 'HCP') p
    FULL JOIN (FROM sides WHERE account_type = 'HCO') o USING (level, territory_id, payer)
)
SELECT check_name, if(failed = 0, 'PASS', 'FAIL') AS status, failed, checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked) INTO NAME check_name VALUE failed)
