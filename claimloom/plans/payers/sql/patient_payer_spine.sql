-- uses: patient_360, cohort_care, canonical_payers, data_cutoff
SELECT p.patient_id, p.primary_npi, p.hco_npi, coalesce(p.territory_id, 'Unknown') AS territory_id,
       p.latest_plan_id AS plan_id, coalesce(y.payer, 'Unknown') AS payer,
       coalesce(y.insurance_group, 'Unknown') AS insurance_group, p.age, p.latest_therapy,
       count(DISTINCT c.feed || c.claim_id) AS claims, min(c.claim_date) AS first_event_date,
       coalesce(min(c.claim_date) >= min(d.cutoff) - INTERVAL 1 MONTH, false) AS new_1m,
       coalesce(min(c.claim_date) >= min(d.cutoff) - INTERVAL 3 MONTH, false) AS new_3m
FROM patient_360 p
LEFT JOIN canonical_payers y ON y.plan_id = p.latest_plan_id
LEFT JOIN cohort_care c ON c.patient_id = p.patient_id, data_cutoff d
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
