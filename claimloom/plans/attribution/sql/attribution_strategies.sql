-- uses: attribution_ranking, cohort_care
SELECT patient_id,
       first(npi ORDER BY first_visit, last_visit DESC, visits DESC, npi) AS first_seen_npi,
       first(npi ORDER BY visits DESC, priority, last_visit DESC, first_visit, npi) AS most_visits_npi,
       first(npi ORDER BY priority, last_visit DESC, visits DESC, npi) AS specialty_recency_volume_npi,
       first(npi ORDER BY priority, last_visit DESC, npi) AS specialty_recency_npi,
       first(npi ORDER BY last_tx DESC, npi) FILTER (last_tx IS NOT NULL) AS latest_treater_npi
FROM attribution_ranking
LEFT JOIN (SELECT patient_id, npi, max(claim_date) AS last_tx FROM cohort_care WHERE kind = 'TX' GROUP BY ALL)
     USING (patient_id, npi)
GROUP BY patient_id
