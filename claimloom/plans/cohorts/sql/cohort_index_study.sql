-- uses: lookback_diagnoses, patient_profile, enrollment_blocks
SELECT patient_id, index_date, count(*) AS lookback_dates, block_start, block_end
FROM lookback_diagnoses
JOIN patient_profile USING (patient_id)
JOIN enrollment_blocks USING (patient_id)
WHERE gender = 'M' AND block_start <= index_date - INTERVAL 6 MONTH AND block_end >= index_date + INTERVAL 6 MONTH
GROUP BY ALL
