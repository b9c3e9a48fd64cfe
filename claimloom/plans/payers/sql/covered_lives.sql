-- uses: claims_by_level
SELECT level, territory_id, payer, count(DISTINCT patient_id) AS lives FROM claims_by_level GROUP BY ALL
