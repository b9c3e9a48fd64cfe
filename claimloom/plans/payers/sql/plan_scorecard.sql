-- uses: unify_claims, study_claims, canonical_payers, data_cutoff
WITH covered AS (
    SELECT plan_id, count(DISTINCT patient_id) AS members FROM unify_claims GROUP BY plan_id
), treated AS (
    SELECT plan_id, count(DISTINCT patient_id) AS on_therapy, count(DISTINCT npi) AS treaters
    FROM study_claims WHERE in_short AND kind = 'TX' GROUP BY plan_id
), filled AS (
    SELECT DISTINCT c.plan_id, c.claim_id, c.result, e.pharmacy_channel
    FROM unify_claims c
    JOIN pharmacy_events e ON e.pharmacy_event_id = c.claim_id
    WHERE c.feed = 'pharmacy' AND c.claim_date BETWEEN DATE '2023-08-01' AND (SELECT cutoff FROM data_cutoff)
      AND c.ndc IN (SELECT code FROM code_lists WHERE list_name = 'study' AND code_type = 'NDC' AND label = 'legacy')
), ranked AS (
    SELECT payer, dense_rank() OVER (ORDER BY count(DISTINCT patient_id) DESC) AS standing
    FROM unify_claims JOIN canonical_payers USING (plan_id) WHERE payer IS NOT NULL GROUP BY payer
)
SELECT plan_id, payer, coalesce(min(members), 0) AS lives, coalesce(min(on_therapy), 0) AS patients,
       coalesce(min(treaters), 0) AS hcps, count(claim_id) AS fills, count(*) FILTER (result = 'PAID') AS paid,
       count(*) FILTER (result = 'REJECTED') AS rejected, count(*) FILTER (result = 'REVERSED') AS reversed,
       rejected / greatest(fills, 1) AS rejection_rate,
       string_agg(DISTINCT pharmacy_channel, ',' ORDER BY pharmacy_channel) AS channels,
       coalesce(min(standing), 0)::INTEGER AS payer_rank
FROM canonical_payers
LEFT JOIN covered USING (plan_id)
LEFT JOIN treated USING (plan_id)
LEFT JOIN filled USING (plan_id)
LEFT JOIN ranked USING (payer)
GROUP BY plan_id, payer
