-- uses: spine_by_level, cohort_care
SELECT level, territory_id, payer, count(DISTINCT npi) AS hcps, count(DISTINCT org_npi) AS hcos
FROM spine_by_level
LEFT JOIN cohort_care USING (patient_id)
GROUP BY ALL
