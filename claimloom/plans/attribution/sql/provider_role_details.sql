-- uses: patient_provider_roles, provider_directory
SELECT r.*, d.specialty, d.hco_npi, (SELECT max(organization_name) FROM providers o WHERE o.npi = d.hco_npi) AS hco_name,
       d.territory_id
FROM patient_provider_roles r
LEFT JOIN provider_directory d USING (npi)
