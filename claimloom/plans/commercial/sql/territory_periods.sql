-- uses: territory_map, data_cutoff
SELECT territory_id, unnest(['LTD', 'YTD', 'QTD', 'MTD']) AS period,
       unnest([DATE '2026-03-01', date_trunc('year', cutoff), date_trunc('quarter', cutoff),
               date_trunc('month', cutoff)]) AS first_day,
       cutoff AS last_day
FROM (SELECT DISTINCT territory_id FROM territory_map WHERE territory_id IS NOT NULL), data_cutoff
