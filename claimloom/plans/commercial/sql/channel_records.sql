-- uses: territory_map
WITH latest AS (
    FROM channel_feed WHERE feed NOT IN ('SHIPMENT', 'DISPENSE') OR replace(ndc, '-', '') = '99002000101'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingestion_date DESC) = 1
)
SELECT r.record_id, r.feed, r.account_id, r.channel_patient_id, r.event_date, r.quantity,
       CASE WHEN r.feed = 'SHIPMENT' THEN if(a.account_type = 'SP', 'SP', 'HCO') END AS channel, t.territory_id,
       coalesce(r.channel_patient_id IS NOT NULL
                AND (r.feed = 'DISPENSE' AND r.fill_type ILIKE 'paid' AND r.returned_flag ILIKE 'n'
                     OR r.feed = 'HUB' AND r.status_source ILIKE '%hub%'), false) AS counts_patient
FROM latest r
LEFT JOIN crm_accounts a ON a.account_id = r.account_id
LEFT JOIN territory_map t ON t.zip5 = lpad(nullif(left(regexp_replace(
    if(r.feed IN ('SHIPMENT', 'FIELD'), a.zip, r.postal_code), '[^0-9]', '', 'g'), 5), ''), 5, '0')
