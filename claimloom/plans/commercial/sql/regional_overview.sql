-- uses: sales_areas, regional_facts
SELECT level, region_id, region_name, a.territory_id, territory_name,
       count(DISTINCT subject) FILTER (source = 'dispense') AS dispense_patients,
       count(DISTINCT subject) FILTER (source = 'hub') AS hub_patients,
       coalesce(sum(quantity), 0)::BIGINT AS field_patients,
       count(DISTINCT subject) FILTER (source = 'prescriber') AS prescribers,
       coalesce(sum(first_order_accounts), 0)::BIGINT AS ordering_accounts,
       coalesce(sum(f.total_units), 0)::BIGINT AS total_units, coalesce(sum(f.sp_units), 0)::BIGINT AS sp_units,
       sum(f.sp_units) / nullif(sum(f.total_units), 0) AS sp_share
FROM sales_areas a
LEFT JOIN regional_facts f USING (member_id, member_region)
GROUP BY ALL
