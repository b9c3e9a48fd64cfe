-- uses: study_claims
WITH dates AS (
    SELECT patient_id,
           first(label ORDER BY claim_date DESC, label = 'new' DESC, label)
               FILTER (kind = 'NEW' OR claim_date >= DATE '2023-08-01') AS latest_class,
           max(claim_date) FILTER (label = 'legacy' AND in_long) AS legacy,
           max(claim_date) FILTER (label = 'support' AND in_long) AS support,
           max(claim_date) FILTER (label = 'new' AND by_ndc) AS last_new,
           min(claim_date) FILTER (label = 'new' AND by_ndc) AS switch_date
    FROM study_claims WHERE kind IN ('TX', 'NEW') GROUP BY patient_id
)
SELECT patient_id, latest_class,
       CASE WHEN last_new IS NOT NULL THEN if(legacy > last_new, 'legacy', 'new')
            WHEN legacy IS NOT NULL AND (support IS NULL OR support <= legacy) THEN 'legacy'
            WHEN support IS NOT NULL THEN 'support' ELSE latest_class END AS latest_therapy,
       CASE WHEN last_new IS NOT NULL THEN if(coalesce(legacy, support) IS NULL, 'New', 'Switched')
            WHEN coalesce(legacy, support) IS NOT NULL THEN 'Not switched' END AS switch_status,
       switch_date
FROM dates
