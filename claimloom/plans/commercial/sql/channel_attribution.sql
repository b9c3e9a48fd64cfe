-- uses: unify_claims, study_claims, patient_360, patient_360_new_drug, patient_provider_roles, provider_directory
-- uses: provider_reference, channel_records
WITH dispenses AS (
    SELECT DISTINCT channel_patient_id, event_date, upper(regexp_replace(ndc, '[ .-]', '', 'g')) AS drug
    FROM channel_feed WHERE feed = 'DISPENSE' AND channel_patient_id IS NOT NULL AND event_date IS NOT NULL AND drug <> ''
), links AS (
    SELECT channel_patient_id, drug AS ndc, patient_id, abs(event_date - claim_date)::INTEGER AS gap_days
    FROM dispenses
    LEFT JOIN (FROM unify_claims WHERE feed = 'pharmacy') f ON f.ndc = drug AND abs(event_date - claim_date) <= 7
    QUALIFY row_number() OVER (PARTITION BY channel_patient_id, drug ORDER BY gap_days, patient_id) = 1
), prescribers AS (
    SELECT patient_id, npi FROM study_claims JOIN provider_directory USING (npi) JOIN patient_360_new_drug USING (patient_id)
    WHERE kind = 'NEW' AND in_short AND eligible
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY claim_date DESC, npi DESC) = 1
), known AS (
    SELECT patient_id, age, coalesce(p.npi, r.npi) AS hcp_npi
    FROM patient_360
    LEFT JOIN prescribers p USING (patient_id)
    LEFT JOIN (FROM patient_provider_roles WHERE role = 'latest_claim') r USING (patient_id)
)
SELECT links.*, age, hcp_npi, hco_npi, territory_id,
       channel_patient_id IN (SELECT channel_patient_id FROM channel_records
                              WHERE feed = 'HUB' AND counts_patient) AS in_hub
FROM links LEFT JOIN known USING (patient_id) LEFT JOIN provider_reference ON npi = hcp_npi
