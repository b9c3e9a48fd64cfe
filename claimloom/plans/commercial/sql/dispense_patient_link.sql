SELECT d.channel_patient_id, f.patient_id, d.event_date AS ship_date, f.fill_date,
       abs(d.event_date - f.fill_date)::INTEGER AS gap_days
FROM channel_feed d
JOIN pharmacy_events f ON f.fill_date BETWEEN d.event_date - 7 AND d.event_date + 7
WHERE d.feed = 'DISPENSE' AND d.channel_patient_id IS NOT NULL
  AND regexp_replace(d.ndc, '[ -]', '', 'g') = '99002000101'
  AND regexp_replace(f.ndc11, '[ -]', '', 'g') = '99002000101'
QUALIFY row_number() OVER (PARTITION BY d.channel_patient_id
    ORDER BY gap_days, f.patient_id, ship_date, f.fill_date) = 1
