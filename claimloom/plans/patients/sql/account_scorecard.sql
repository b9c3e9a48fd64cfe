-- uses: patient_360, dispense_patient_link, channel_records
WITH scores AS (
    SELECT level, coalesce(if(level = 'HCP', primary_npi, hco_npi), 'Unknown') AS account_npi, count(*) AS patients,
           count(*) FILTER (latest_therapy = 'new') AS on_new,
           count(*) FILTER (latest_therapy IN ('legacy', 'support')) AS on_legacy,
           count(*) FILTER (latest_therapy = 'new' AND age < 17) AS on_new_under_17,
           count(*) FILTER (latest_therapy IN ('legacy', 'support') AND age < 17) AS on_legacy_under_17,
           count(*) FILTER (patient_id IN (SELECT patient_id FROM dispense_patient_link)) AS dispensed_patients
    FROM patient_360, (VALUES ('HCP'), ('HCO')) levels(level)
    GROUP BY 1, 2
), shipped AS (
    SELECT npi, sum(quantity)::BIGINT AS quantity
    FROM channel_records JOIN crm_accounts USING (account_id)
    WHERE feed = 'SHIPMENT' AND npi <> 'Unknown'
    GROUP BY npi
)
SELECT scores.*, CASE WHEN level = 'HCO' THEN coalesce(quantity, 0) END AS units
FROM scores
LEFT JOIN shipped ON npi = account_npi
