WITH events AS (
    SELECT 'medical' AS feed, medical_event_id AS claim_id, patient_id, service_date AS claim_date,
           coalesce(rendering_npi, referring_npi) AS npi, billing_npi AS org_npi, plan_id, 'PAID' AS result,
           diagnosis_codes AS dx, procedure_code AS proc, ndc11, trim(place_of_service, ' ') AS pos
    FROM medical_events
    UNION
    SELECT 'pharmacy', pharmacy_event_id, patient_id, fill_date, prescriber_npi, pharmacy_npi,
           coalesce(primary_plan_id, secondary_plan_id), upper(trim(transaction_result, ' ')),
           diagnosis_code, NULL, ndc11, NULL
    FROM pharmacy_events
)
SELECT feed, claim_id, patient_id, claim_date, npi, org_npi, plan_id, result,
       nullif(array_to_string(list_sort(list_distinct(
           regexp_extract_all(upper(regexp_replace(dx, '[ .-]', '', 'g')), '[^|]+'))), '|'), '') AS dx_codes,
       nullif(upper(regexp_replace(proc, '[ .-]', '', 'g')), '') AS procedure_code,
       nullif(upper(regexp_replace(ndc11, '[ .-]', '', 'g')), '') AS ndc,
       CASE WHEN regexp_full_match(pos, '[0-9]{1,9}') THEN TRY_CAST(pos AS INTEGER) END AS place
FROM events
WHERE claim_date IS NOT NULL
