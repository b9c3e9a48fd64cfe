-- uses: workplaces, organization_master, territory_map
WITH counts AS (
    SELECT unnest(['organizations', 'territories']) AS measure, unnest([count(*), count(DISTINCT t.territory_id)]) AS n
    FROM workplaces w
    JOIN organization_master o ON o.entity_id = w.parent_id
    LEFT JOIN territory_map t ON t.zip5 = o.zip
    GROUP BY w.entity_id
)
SELECT measure,
       CASE WHEN n > 15 THEN '16+' WHEN n > 10 THEN '11-15' WHEN n > 8 THEN '9-10' WHEN n > 5 THEN '6-8'
            ELSE n::VARCHAR END AS band,
       count(*) AS hcps
FROM counts
GROUP BY ALL
