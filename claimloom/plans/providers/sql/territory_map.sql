SELECT zip5, territory_id, territory_name, region_id, state,
       count(DISTINCT territory_id) OVER (PARTITION BY zip5) AS territories
FROM (SELECT *, lpad(nullif(left(regexp_replace(zipcode, '[^0-9]', '', 'g'), 5), ''), 5, '0') AS zip5
      FROM zip_territory)
WHERE zip5 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip5 ORDER BY territory_id, territory_name, region_id, state) = 1
