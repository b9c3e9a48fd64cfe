-- uses: claims_by_level
SELECT level, territory_id, payer, count(*) AS lives
FROM (
    FROM claims_by_level WHERE plan_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY level, patient_id ORDER BY claim_date DESC, plan_id DESC, npi DESC NULLS LAST) = 1)
GROUP BY ALL
