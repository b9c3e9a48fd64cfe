-- uses: study_claims, primary_provider, provider_regions, channel_records, territory_map
WITH latest AS (
    FROM channel_feed WHERE feed NOT IN ('SHIPMENT', 'DISPENSE') OR replace(ndc, '-', '') = '99002000101'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingestion_date DESC) = 1
), records AS (
    SELECT r.*, r.event_date AS day, r.territory_id AS member_id, coalesce(region_id, 'Unknown') AS member_region
    FROM channel_records r
    JOIN latest USING (record_id)
    LEFT JOIN crm_accounts a ON a.account_id = r.account_id
    JOIN territory_map t ON t.zip5 = lpad(nullif(left(regexp_replace(
        if(r.feed IN ('SHIPMENT', 'FIELD'), a.zip, postal_code), '[^0-9]', '', 'g'), 5), ''), 5, '0')
    WHERE r.territory_id IS NOT NULL AND r.event_date IS NOT NULL
)
SELECT 'claims' AS source, member_id, member_region, claim_date AS day, patient_id::VARCHAR AS subject
FROM study_claims JOIN primary_provider USING (patient_id) JOIN provider_regions p ON p.npi = primary_npi
WHERE kind = 'NEW'
UNION ALL
SELECT 'prescriber', member_id, member_region, claim_date, npi
FROM study_claims JOIN provider_regions USING (npi) WHERE kind = 'NEW'
UNION ALL
SELECT lower(feed), member_id, member_region, day, channel_patient_id::VARCHAR FROM records WHERE counts_patient
UNION ALL BY NAME
SELECT member_id, member_region, day, quantity FROM records WHERE feed = 'FIELD'
UNION ALL BY NAME
SELECT member_id, member_region, day, quantity AS total_units, if(channel = 'SP', quantity, 0) AS sp_units,
       if(channel = 'HCO', quantity, 0) AS hco_units,
       (channel = 'HCO' AND row_number() OVER (PARTITION BY account_id ORDER BY day) = 1)::INT AS first_order_accounts
FROM records WHERE feed = 'SHIPMENT'
