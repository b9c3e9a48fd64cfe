-- uses: patient_360, provider_role_details, provider_regions, sales_areas
WITH roles AS (
    PIVOT provider_role_details
    ON role IN ('first_dx', 'first_tx', 'latest_claim', 'latest_tx', 'recent_treater',
                'most_seen_1', 'most_seen_2', 'most_seen_3', 'most_seen_4', 'most_seen_5')
    USING max(npi) AS npi, max(provider_name) AS provider_name, max(specialty) AS specialty,
          max(hco_name) AS hco_name, max(visits) AS visits, max(last_visit) AS last_visit
    GROUP BY patient_id
)
SELECT p.*, a.territory_name, a.region_id, a.region_name, roles.* EXCLUDE (patient_id)
FROM patient_360 p
LEFT JOIN provider_regions r ON r.npi = p.primary_npi
LEFT JOIN sales_areas a ON a.territory_id = p.territory_id AND a.region_id = r.member_region AND a.level = 'TERRITORY'
LEFT JOIN roles USING (patient_id)
