-- uses: cohort_current, attribution_ranking, provider_directory
SELECT c.patient_id, r.npi AS primary_npi, coalesce(d.specialty, 'NA') AS specialty, d.hco_npi, d.territory_id,
       coalesce(r.visits, 0) AS visits, coalesce(r.dx_visits, 0) AS dx_visits, coalesce(r.tx_visits, 0) AS tx_visits
FROM cohort_current c
LEFT JOIN attribution_ranking r ON r.patient_id = c.patient_id AND r.rank = 1
LEFT JOIN provider_directory d ON d.npi = r.npi
