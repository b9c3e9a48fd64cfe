-- uses: sightings, channel_records
SELECT source, coalesce(territory_id, 'Unknown') AS territory_id, day, count(DISTINCT subject) AS patients
FROM sightings WHERE source <> 'prescriber' GROUP BY 1, 2, 3
UNION ALL
SELECT 'field', coalesce(territory_id, 'Unknown'), event_date, sum(coalesce(quantity, 0))::BIGINT
FROM channel_records WHERE feed = 'FIELD' AND event_date IS NOT NULL GROUP BY 2, 3
