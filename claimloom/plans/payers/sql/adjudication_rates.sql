-- uses: spine_by_level, study_claims, unify_claims, data_cutoff
WITH events AS (
    SELECT DISTINCT c.patient_id, l.label AS drug, c.feed, c.claim_id, c.result
    FROM unify_claims c
    JOIN code_lists l ON l.list_name = 'study' AND l.code_type = 'NDC' AND l.code = c.ndc
    WHERE c.feed = 'pharmacy' AND c.claim_date BETWEEN DATE '2020-08-01' AND (SELECT cutoff FROM data_cutoff)
    UNION ALL
    SELECT patient_id, label, feed, claim_id, NULL FROM study_claims WHERE feed = 'medical' AND in_long
)
SELECT level, territory_id, payer, drug, count(*) FILTER (feed = 'pharmacy') AS fills,
       count(*) FILTER (feed = 'medical') AS medical_claims,
       round(10000 * count(*) FILTER (result = 'PAID') / greatest(fills, 1)) / 100 AS approval_rate,
       round(10000 * count(*) FILTER (result = 'REJECTED') / greatest(fills, 1)) / 100 AS rejection_rate,
       round(10000 * count(*) FILTER (result = 'REVERSED') / greatest(fills, 1)) / 100 AS reversal_rate,
       round(10000 * count(*) FILTER (result = 'REJECTED') / greatest(fills + medical_claims, 1)) / 100 AS denial_rate
FROM (FROM spine_by_level, (VALUES ('legacy'), ('new')) drugs(drug))
LEFT JOIN events USING (patient_id, drug)
GROUP BY level, territory_id, payer, drug
