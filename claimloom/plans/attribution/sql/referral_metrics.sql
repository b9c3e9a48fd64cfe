WITH inbound AS (
    SELECT rendering_npi AS npi, count(DISTINCT patient_id) AS seen, count(DISTINCT referring_npi) AS sources,
           count(DISTINCT patient_id) FILTER (referring_npi IS NOT NULL) AS received
    FROM medical_events WHERE rendering_npi IS NOT NULL GROUP BY 1
), outbound AS (
    SELECT referring_npi AS npi, count(DISTINCT patient_id) AS sent
    FROM medical_events WHERE referring_npi IS NOT NULL GROUP BY 1
)
SELECT npi, coalesce(seen, 0) AS patients, coalesce(sources, 0) AS referrers,
       coalesce(received, 0) AS referred_in, coalesce(sent, 0) AS referred_out
FROM inbound
FULL JOIN outbound USING (npi)
