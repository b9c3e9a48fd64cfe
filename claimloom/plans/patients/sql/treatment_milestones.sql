-- uses: study_claims, first_entries
WITH care AS (
    SELECT *, min(claim_date) FILTER (kind = 'DX') OVER (PARTITION BY patient_id) AS first_dx_date
    FROM study_claims WHERE kind IN ('DX', 'TX')
), dates AS (
    SELECT patient_id, first_dx_date, min(claim_date) FILTER (kind = 'TX') AS first_tx_date,
           min(claim_date) FILTER (kind = 'TX' AND claim_date >= first_dx_date) AS first_tx_after_dx,
           max(claim_date) FILTER (in_long) AS latest_claim_date,
           max(claim_date) FILTER (in_long AND kind = 'TX') AS latest_tx_date,
           count(DISTINCT claim_date) FILTER (in_short AND label = 'legacy') AS legacy_fills,
           first(place ORDER BY claim_date DESC, place NULLS LAST) FILTER (in_short AND kind = 'TX') AS last_place
    FROM care GROUP BY patient_id, first_dx_date
)
SELECT patient_id, first_dx_date, first_tx_date, first_tx_after_dx, latest_claim_date, latest_tx_date,
       round(date_diff('month', first_dx_date, first_tx_after_dx)
             + (day(first_tx_after_dx) - day(first_dx_date)) / 31)::INTEGER AS months_to_tx,
       round(date_diff('month', first_tx_after_dx, latest_tx_date)
             + (day(latest_tx_date) - day(first_tx_after_dx)) / 31)::INTEGER AS months_on_tx,
       legacy_fills, s.label AS care_site
FROM dates
LEFT JOIN first_entries s ON s.list_name = 'place' AND s.code = last_place::VARCHAR
