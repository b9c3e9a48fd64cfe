-- uses: sales_areas, data_cutoff, regional_facts
WITH cells AS (
    SELECT a.*, unnest(['LTD', 'YTD', 'QTD', 'MTD']) AS period, cutoff AS last_day,
           unnest([DATE '2026-03-01', date_trunc('year', cutoff), date_trunc('quarter', cutoff),
                   date_trunc('month', cutoff)]) AS first_day
    FROM sales_areas a, data_cutoff
), wide AS (
    SELECT level, region_id, region_name, c.territory_id, territory_name, period,
           count(DISTINCT subject) FILTER (source = 'claims') AS claims_patients,
           count(DISTINCT subject) FILTER (source = 'dispense') AS dispense_patients,
           count(DISTINCT subject) FILTER (source = 'hub') AS hub_patients,
           count(DISTINCT subject) FILTER (source = 'prescriber') AS prescribers,
           coalesce(sum(COLUMNS(['total_units', 'sp_units', 'hco_units', 'first_order_accounts'])), 0)::BIGINT
    FROM cells c
    LEFT JOIN regional_facts f
        ON f.member_id = c.member_id AND f.member_region = c.member_region AND f.day BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT level, region_id, region_name, territory_id, territory_name, metric, period, value
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (level, region_id, region_name, territory_id, territory_name, period))
      INTO NAME metric VALUE value)
