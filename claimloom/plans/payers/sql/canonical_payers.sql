-- uses: folded_names
SELECT plan_id, source_name, insurance_group, payer,
       CASE WHEN payer IS NOT NULL THEN 1000 + dense_rank() OVER (ORDER BY payer NULLS LAST) END AS payer_key
FROM (SELECT plan_id, max(payer_name) AS source_name, max(insurance_group) AS insurance_group FROM plans GROUP BY 1)
LEFT JOIN folded_names ON name = source_name
