-- uses: cohort_care
SELECT patient_id, year(claim_date) || '-Q' || quarter(claim_date) AS quarter,
       count(DISTINCT claim_date) FILTER (kind = 'DX') AS dx_dates,
       count(DISTINCT claim_date) FILTER (kind = 'TX') AS tx_dates,
       string_agg(claim_date || ':' || place, ',' ORDER BY claim_date, place) FILTER (kind = 'TX') AS site_history
FROM (SELECT DISTINCT patient_id, claim_date, kind, place FROM cohort_care)
GROUP BY 1, 2
