-- uses: territory_periods, sightings, channel_volume
WITH people AS (
    SELECT p.territory_id, p.period, count(DISTINCT subject) FILTER (source = 'claims') AS claims_patients,
           count(DISTINCT subject) FILTER (source = 'dispense') AS dispense_patients,
           count(DISTINCT subject) FILTER (source = 'hub') AS hub_patients,
           count(DISTINCT subject) FILTER (source = 'prescriber') AS prescribers
    FROM territory_periods p
    LEFT JOIN sightings s ON s.territory_id = p.territory_id AND s.day BETWEEN p.first_day AND p.last_day
    GROUP BY ALL
), units AS (
    SELECT p.territory_id, p.period,
           coalesce(sum(COLUMNS(['total_units', 'sp_units', 'hco_units', 'first_order_accounts'])), 0)::BIGINT
    FROM territory_periods p
    LEFT JOIN channel_volume v ON v.territory_id = p.territory_id AND v.day BETWEEN p.first_day AND p.last_day
    GROUP BY ALL
)
SELECT territory_id, metric, period, value
FROM (UNPIVOT (FROM people JOIN units USING (territory_id, period))
      ON COLUMNS(* EXCLUDE (territory_id, period)) INTO NAME metric VALUE value)
