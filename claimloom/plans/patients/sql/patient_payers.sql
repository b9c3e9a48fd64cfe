-- uses: unify_claims, study_claims, data_cutoff, canonical_payers
WITH main AS (
    SELECT patient_id, list(source_name ORDER BY claims DESC, source_name) AS ranking
    FROM (
        SELECT patient_id, source_name, count(*) AS claims
        FROM unify_claims JOIN canonical_payers USING (plan_id)
        WHERE result = 'PAID' AND source_name IS NOT NULL
          AND claim_date BETWEEN DATE '2023-08-01' AND (SELECT cutoff FROM data_cutoff)
        GROUP BY ALL)
    GROUP BY patient_id
), latest AS (
    SELECT patient_id, first(plan_id ORDER BY claim_date DESC, npi NULLS FIRST, claim_id DESC, feed) AS latest_plan_id
    FROM study_claims WHERE in_long AND kind IN ('DX', 'TX') AND plan_id IS NOT NULL GROUP BY patient_id
)
SELECT patient_id, ranking[1] AS primary_payer, ranking[2] AS secondary_payer, latest_plan_id,
       coalesce(insurance_group, 'Unknown') AS latest_insurance
FROM (SELECT DISTINCT patient_id FROM unify_claims)
LEFT JOIN main USING (patient_id)
LEFT JOIN latest USING (patient_id)
LEFT JOIN canonical_payers ON plan_id = latest_plan_id
