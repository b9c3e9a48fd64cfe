-- uses: unify_claims
WITH deliveries AS (
    SELECT 'medical' AS feed, medical_event_id AS claim_id, min(ingestion_date) AS day FROM medical_events GROUP BY ALL
    UNION ALL SELECT 'pharmacy', pharmacy_event_id, min(ingestion_date) FROM pharmacy_events GROUP BY ALL
)
SELECT c.*, date_trunc('month', claim_date)::DATE AS claim_month,
       CASE WHEN day <= DATE '2025-12-31' THEN 1 WHEN day <= DATE '2026-06-30' THEN 2 ELSE 3 END AS run
FROM unify_claims c JOIN deliveries USING (feed, claim_id)
