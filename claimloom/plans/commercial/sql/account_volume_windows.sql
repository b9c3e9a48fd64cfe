WITH latest AS (
    FROM channel_feed WHERE feed = 'SHIPMENT' AND is_current AND replace(ndc, '-', '') = '99002000101'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingestion_date DESC) = 1
), kept AS (
    SELECT account_id, event_date AS day, coalesce(quantity, 0) AS units, max(event_date) OVER () AS last_order
    FROM latest WHERE account_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT account_id, account_name, if(account_type = 'SP', 'SP', 'HCO') AS channel,
       sum(if(day >= DATE '2026-03-01', units, 0))::BIGINT AS ltd,
       sum(if(day >= DATE '2026-01-01', units, 0))::BIGINT AS ytd,
       sum(if(day >= DATE '2026-07-01', units, 0))::BIGINT AS qtd,
       sum(if(day >= DATE '2026-09-01', units, 0))::BIGINT AS mtd,
       sum(if(day >= last_order - dayofweek(last_order)::INTEGER, units, 0))::BIGINT AS wtd,
       sum(if(DATE '2026-09-12' - day BETWEEN 0 AND 6, units, 0))::BIGINT AS last_week,
       sum(if(DATE '2026-09-12' - day BETWEEN 0 AND 29, units, 0))::BIGINT AS last_30,
       sum(if(DATE '2026-09-12' - day BETWEEN 0 AND 89, units, 0))::BIGINT AS last_90
FROM kept
LEFT JOIN crm_accounts USING (account_id)
GROUP BY 1, 2, 3
