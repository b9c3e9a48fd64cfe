-- uses: territory_periods, channel_records
SELECT p.territory_id, p.period, coalesce(sum(quantity) FILTER (channel = 'HCO'), 0)::BIGINT AS hco_units,
       coalesce(sum(quantity) FILTER (feed = 'DISPENSE' AND counts_patient), 0)::BIGINT AS dispensed_units,
       hco_units + dispensed_units AS demand_units
FROM territory_periods p
LEFT JOIN channel_records r ON r.territory_id = p.territory_id AND r.event_date BETWEEN p.first_day AND p.last_day
GROUP BY 1, 2
