-- uses: territory_map
WITH places AS (
    SELECT territory_id, coalesce(region, 'Unknown') AS region_id,
           coalesce((SELECT min(territory_name) FROM zip_territory z WHERE z.territory_id = t.territory_id),
                    'Unknown') AS territory_name,
           coalesce((SELECT min(region_name) FROM zip_territory z WHERE z.region_id = t.region),
                    'Unknown') AS region_name
    FROM (SELECT DISTINCT territory_id, region_id AS region FROM territory_map WHERE territory_id IS NOT NULL) t
)
SELECT territory_id AS member_id, region_id AS member_region, 'TERRITORY' AS level,
       region_id, region_name, territory_id, territory_name
FROM places
UNION ALL SELECT territory_id, region_id, 'REGION', region_id, region_name, 'ALL', 'All Territory' FROM places
UNION ALL SELECT territory_id, region_id, 'NATIONAL', 'ALL', 'All Region', 'ALL', 'All Territory' FROM places
UNION ALL SELECT NULL, NULL, 'NATIONAL', 'ALL', 'All Region', 'ALL', 'All Territory'
