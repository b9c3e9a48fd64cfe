-- uses: channel_records
WITH shipped AS (
    SELECT *, min(event_date) OVER (PARTITION BY account_id) AS first_order
    FROM channel_records WHERE feed = 'SHIPMENT' AND territory_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT territory_id, event_date AS day, coalesce(sum(quantity), 0)::BIGINT AS total_units,
       coalesce(sum(quantity) FILTER (channel = 'SP'), 0)::BIGINT AS sp_units,
       coalesce(sum(quantity) FILTER (channel = 'HCO'), 0)::BIGINT AS hco_units,
       if(total_units > 0, round(10000 * sp_units / total_units) / 10000, 0) AS sp_share,
       if(total_units > 0, round(10000 * hco_units / total_units) / 10000, 0) AS hco_share,
       count(DISTINCT account_id) FILTER (channel = 'HCO' AND event_date = first_order) AS first_order_accounts
FROM shipped
GROUP BY territory_id, event_date
