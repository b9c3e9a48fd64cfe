-- uses: payer_360
SELECT territory_id, payer, patients, lives,
       round(10000 * patients / sum(patients) OVER (PARTITION BY territory_id)) / 100 AS patient_share_pct,
       dense_rank() OVER (PARTITION BY territory_id ORDER BY lives DESC)::INTEGER AS lives_rank
FROM payer_360
WHERE level = 'TERRITORY_PAYER'
