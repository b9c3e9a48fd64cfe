-- uses: payer_360, payer_provider_detail, data_cutoff
WITH units AS (
    SELECT 'DUPLICATE_GRAIN' AS check_name, count(*) OVER (PARTITION BY level, territory_id, payer) > 1 AS offends
    FROM payer_360
    UNION ALL SELECT 'PATIENTS_LE_LIVES', patients > lives FROM payer_360
    UNION ALL SELECT 'PARTS_LE_TOTAL', medicare + medicaid + commercial > patients FROM payer_360
    UNION ALL
    SELECT 'ROLLUP_MATCH', p.patients IS DISTINCT FROM (
        SELECT sum(c.patients) FROM payer_360 c
        WHERE c.level = 'TERRITORY_PAYER' AND p.territory_id IN (c.territory_id, 'ALL') AND p.payer IN (c.payer, 'ALL'))
    FROM payer_360 p WHERE p.level <> 'TERRITORY_PAYER'
    UNION ALL
    SELECT 'MARKET_SHARE_SUM_100', coalesce(sum(share_pct), 0) NOT BETWEEN 99.9 AND 100.1
    FROM payer_360 WHERE level = 'TERRITORY_PAYER' GROUP BY territory_id
    UNION ALL SELECT 'DATE_WITHIN_CUTOFF', last_tx_date > cutoff FROM payer_provider_detail, data_cutoff
    UNION ALL SELECT 'RATE_BOUNDS', denial_rate NOT BETWEEN 0 AND 100 FROM payer_provider_detail
    UNION ALL
    SELECT 'NATIONAL_PATIENT_MATCH', sum(patients) FILTER (level = 'NATIONAL')
               IS DISTINCT FROM (SELECT sum(patients) FROM payer_360 WHERE level = 'NATIONAL')
    FROM payer_provider_detail GROUP BY account_type
)
SELECT check_name, if(bool_or(offends), 'FAIL', 'PASS') AS status, count(*) FILTER (offends) AS failed,
       count(units.check_name) AS checked
FROM (SELECT unnest(['DUPLICATE_GRAIN', 'PATIENTS_LE_LIVES', 'PARTS_LE_TOTAL', 'ROLLUP_MATCH', 'MARKET_SHARE_SUM_100',
                     'DATE_WITHIN_CUTOFF', 'RATE_BOUNDS', 'NATIONAL_PATIENT_MATCH']) AS check_name)
LEFT JOIN units USING (check_name)
GROUP BY check_name
