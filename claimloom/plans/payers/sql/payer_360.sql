-- uses: spine_by_level, covered_lives, reconcile_payer_names
WITH cells AS (
    SELECT level, territory_id, payer, count(*) AS patients,
           count(*) FILTER (insurance_group = 'MEDICARE') AS medicare,
           count(*) FILTER (insurance_group = 'MEDICAID') AS medicaid,
           count(*) FILTER (insurance_group = 'COMMERCIAL') AS commercial,
           count(*) FILTER (age < 17) AS under_17, count(*) FILTER (latest_therapy = 'new') AS on_new,
           count(*) FILTER (new_1m) AS new_1m, count(*) FILTER (new_3m) AS new_3m,
           count(DISTINCT primary_npi) AS hcps, count(DISTINCT hco_npi) AS hcos, coalesce(min(lives), 0) AS lives
    FROM spine_by_level
    LEFT JOIN covered_lives USING (level, territory_id, payer)
    GROUP BY level, territory_id, payer
), compared AS (
    SELECT c.*, sum(p.lives) AS market, count(*) FILTER (p.payer <> 'Unknown') AS rivals,
           count(*) FILTER (p.payer <> 'Unknown' AND p.patients > c.patients) AS ahead
    FROM cells c
    JOIN cells p ON p.level = c.level AND (c.level <> 'TERRITORY_PAYER' OR p.territory_id = c.territory_id)
    GROUP BY ALL
)
SELECT c.* EXCLUDE (market, rivals, ahead), 100 * lives / nullif(market, 0) AS share_pct,
       if(c.payer = 'Unknown', rivals, ahead + 1)::INTEGER AS payer_rank, coalesce(r.owner, '-') AS owner
FROM compared c
LEFT JOIN reconcile_payer_names r ON r.payer = c.payer
