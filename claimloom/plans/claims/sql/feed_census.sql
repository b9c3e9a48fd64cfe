WITH events AS (
    SELECT 'medical' AS feed, patient_id, coalesce(rendering_npi, referring_npi) AS hcp,
           CASE WHEN billing_npi IN (SELECT npi FROM providers WHERE provider_type = 'ORGANIZATION')
                THEN billing_npi END AS hco
    FROM medical_events
    UNION ALL
    SELECT 'pharmacy', patient_id, prescriber_npi, pharmacy_npi FROM pharmacy_events
)
SELECT f.feed, count(DISTINCT patient_id) AS patients, count(DISTINCT hcp) AS hcps, count(DISTINCT hco) AS hcos
FROM (VALUES ('medical'), ('pharmacy'), ('combined')) f(feed)
LEFT JOIN events e ON f.feed IN (e.feed, 'combined')
GROUP BY f.feed
