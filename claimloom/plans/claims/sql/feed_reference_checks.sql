WITH events AS (
    SELECT 'medical' AS feed, medical_event_id AS id, patient_id, coalesce(rendering_npi, referring_npi) AS npi, plan_id
    FROM medical_events
    UNION
    SELECT 'pharmacy', pharmacy_event_id, patient_id, prescriber_npi, coalesce(primary_plan_id, secondary_plan_id)
    FROM pharmacy_events
), links AS (
    SELECT feed, 'patient' AS link, patient_id IS NULL AS missing, patient_id IN (SELECT patient_id
    FROM patients) AS hit
    FROM events
    UNION ALL SELECT feed, 'provider', npi IS NULL, npi IN (SELECT npi FROM providers) FROM events
    UNION ALL SELECT feed, 'plan', plan_id IS NULL, plan_id IN (SELECT plan_id FROM plans) FROM events
    UNION ALL
    SELECT feed, 'payer', plan_id IS NULL, plan_id IN (SELECT plan_id FROM plans WHERE payer_id IS NOT NULL) FROM events
)
SELECT feed, link, count(*) FILTER (missing) AS null_keys, count(*) FILTER (hit) AS "matched",
       count(*) FILTER (NOT missing AND NOT hit) AS unmatched
FROM (FROM (VALUES ('medical'), ('pharmacy')) f(feed), (VALUES ('patient'), ('provider'), ('plan'), ('payer')) l(link))
LEFT JOIN links USING (feed, link)
GROUP BY feed, link
