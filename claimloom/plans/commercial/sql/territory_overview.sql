-- uses: territory_map, sightings, channel_records, channel_volume
WITH facts AS (
    FROM sightings
    UNION ALL BY NAME FROM channel_volume
    UNION ALL BY NAME SELECT territory_id, quantity FROM channel_records WHERE feed = 'FIELD' AND event_date IS NOT NULL
)
SELECT t.territory_id, count(DISTINCT subject) FILTER (source = 'dispense') AS dispense_patients,
       count(DISTINCT subject) FILTER (source = 'hub') AS hub_patients,
       coalesce(sum(quantity), 0)::BIGINT AS field_patients,
       count(DISTINCT subject) FILTER (source = 'prescriber') AS prescribers,
       coalesce(sum(first_order_accounts), 0)::BIGINT AS ordering_accounts,
       coalesce(sum(f.total_units), 0)::BIGINT AS total_units, coalesce(sum(f.sp_units), 0)::BIGINT AS sp_units,
       sum(f.sp_units) / nullif(sum(f.total_units), 0) AS sp_share
FROM (SELECT territory_id FROM territory_map WHERE territory_id IS NOT NULL UNION SELECT 'ALL') t
LEFT JOIN facts f ON f.territory_id IS NOT NULL AND t.territory_id IN (f.territory_id, 'ALL')
GROUP BY t.territory_id
