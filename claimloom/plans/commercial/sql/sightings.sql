-- uses: study_claims, primary_provider, provider_directory, channel_records
SELECT 'claims' AS source, territory_id, claim_date AS day, patient_id::VARCHAR AS subject
FROM study_claims LEFT JOIN primary_provider USING (patient_id) WHERE kind = 'NEW'
UNION ALL
SELECT 'prescriber', territory_id, claim_date, npi
FROM study_claims JOIN provider_directory USING (npi) WHERE kind = 'NEW'
UNION ALL
SELECT lower(feed), territory_id, event_date, channel_patient_id::VARCHAR
FROM channel_records WHERE counts_patient AND event_date IS NOT NULL
