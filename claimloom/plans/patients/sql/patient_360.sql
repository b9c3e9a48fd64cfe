-- uses: patient_profile, treatment_milestones, therapy_status, primary_provider, comorbidity_profile, patient_payers
SELECT patient_id, gender, age, age_band, state, screening_state,
       first_dx_date, first_tx_date, first_tx_after_dx, latest_claim_date, latest_tx_date,
       months_to_tx, legacy_fills, care_site, latest_class, latest_therapy, switch_status, switch_date,
       primary_npi, specialty, hco_npi, territory_id, severity, conditions,
       primary_payer, secondary_payer, latest_plan_id, latest_insurance
FROM primary_provider
LEFT JOIN patient_profile USING (patient_id)
LEFT JOIN treatment_milestones USING (patient_id)
LEFT JOIN therapy_status USING (patient_id)
LEFT JOIN comorbidity_profile USING (patient_id)
LEFT JOIN patient_payers USING (patient_id)
WHERE gender IS DISTINCT FROM 'F' OR latest_class IS DISTINCT FROM 'support'
