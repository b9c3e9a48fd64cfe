-- uses: data_cutoff, channel_records, channel_patients, channel_volume, launch_kpis, regional_kpis
-- uses: launch_patient_splits, account_volume_windows, trend_series, territory_overview
WITH totals (table_name, row_count, total) AS (
    SELECT 'channel_records', count(*), sum(quantity) FROM channel_records
    UNION ALL SELECT 'channel_patients', count(*), sum(patients) FROM channel_patients
    UNION ALL SELECT 'channel_volume', count(*), sum(total_units) FROM channel_volume
    UNION ALL SELECT 'launch_kpis', count(*), sum(value) FROM launch_kpis
    UNION ALL SELECT 'regional_kpis', count(*), sum(value) FROM regional_kpis
    UNION ALL SELECT 'launch_patient_splits', count(*), sum(patients) FROM launch_patient_splits
    UNION ALL SELECT 'account_volume_windows', count(*), sum(ltd) FROM account_volume_windows
    UNION ALL SELECT 'trend_series', count(*), sum(value) FROM trend_series
    UNION ALL SELECT 'territory_overview', count(*), sum(total_units) FROM territory_overview
)
SELECT table_name, DATE '2026-09-16' AS report_date, cutoff, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM totals, data_cutoff
