-- uses: patient_provider_roles, care_team
WITH held AS (
    FROM patient_provider_roles WHERE role IN ('first_dx', 'first_tx') OR role LIKE 'most_seen%'
), best AS (
    SELECT npi, first(kind || slot ORDER BY slot, kind DESC) AS best_role FROM care_team GROUP BY npi
)
SELECT npi, count(DISTINCT patient_id) FILTER (role = 'first_dx') AS first_dx_patients,
       count(DISTINCT patient_id) FILTER (role = 'first_tx') AS first_tx_patients,
       count(DISTINCT patient_id) FILTER (role LIKE 'most_seen%') AS most_seen_patients,
       count(DISTINCT patient_id) AS patients, best_role
FROM held
FULL JOIN best USING (npi)
GROUP BY ALL
