-- uses: patient_360, channel_volume
WITH territories AS (
    SELECT DISTINCT territory_id FROM patient_360 WHERE territory_id IS NOT NULL
)
SELECT t.territory_id, metric, m::DATE AS period_start,
       (SELECT count(*) FROM patient_360 p
        WHERE p.territory_id = t.territory_id AND p.age < 17
          AND date_trunc('month', if(metric = 'new_starts', p.switch_date, p.first_tx_date)) = m) AS value
FROM territories t, (VALUES ('legacy_starts'), ('new_starts')) metrics(metric),
     generate_series(DATE '2023-08-01', DATE '2026-09-01', INTERVAL 1 MONTH) starts(m)
UNION ALL
SELECT t.territory_id, 'units', w::DATE,
       (SELECT coalesce(sum(total_units), 0)::BIGINT FROM channel_volume v
        WHERE v.territory_id = t.territory_id AND v.day - w::DATE BETWEEN 0 AND 6)
FROM territories t, generate_series(DATE '2023-07-28', DATE '2026-09-11', INTERVAL 7 DAY) starts(w)
