"""Explicit schemas for the raw tables. Schemas are never inferred on read."""

MEDICAL_EVENTS_SCHEMA = """
    medical_event_id BIGINT, patient_id BIGINT, service_date DATE, diagnosis_codes STRING,
    procedure_code STRING, ndc11 STRING, rendering_npi STRING, referring_npi STRING,
    billing_npi STRING, billing_npi_confidence STRING, plan_id BIGINT, place_of_service STRING,
    ingestion_date DATE
"""

PHARMACY_EVENTS_SCHEMA = """
    pharmacy_event_id BIGINT, patient_id BIGINT, fill_date DATE, diagnosis_code STRING, ndc11 STRING,
    prescriber_npi STRING, pharmacy_npi STRING, primary_plan_id BIGINT, secondary_plan_id BIGINT,
    transaction_result STRING, transaction_status STRING, pharmacy_channel STRING, ingestion_date DATE
"""

PATIENTS_SCHEMA = """
    patient_id BIGINT, patient_yob DATE, patient_gender STRING,
    geography ARRAY<STRUCT<patient_state: STRING, patient_zip: STRING, valid_to_date: DATE>>,
    enrollment ARRAY<STRUCT<start_date: DATE, end_date: DATE>>
"""

PROVIDERS_SCHEMA = """
    npi STRING, provider_type STRING, first_name STRING, last_name STRING, organization_name STRING,
    primary_specialty STRING, secondary_specialty STRING, hco_primary_npi STRING, address STRING,
    city STRING, state STRING, zip STRING, public_record STRING
"""

REGISTRY_ENTITIES_SCHEMA = """
    entity_id STRING, entity_type STRING, npi STRING, first_name STRING, last_name STRING,
    org_name STRING, org_type STRING, specialty_code STRING, education_id STRING,
    top_parent_id STRING, immediate_parent_id STRING, hospital_parent_id STRING,
    affiliations ARRAY<STRUCT<
        parent_id: STRING, hierarchy_type: STRING, relationship_type: STRING, status: STRING,
        modified_at: TIMESTAMP, status_updated_at: TIMESTAMP>>,
    addresses ARRAY<STRUCT<
        line_1: STRING, city: STRING, postal_code: STRING, record_state: STRING,
        address_status: STRING, verification_status: STRING, modified_at: TIMESTAMP>>,
    npis ARRAY<STRUCT<npi: STRING, is_displayed: BOOLEAN>>,
    licenses ARRAY<STRUCT<
        license_type: STRING, license_number: STRING, status: STRING, record_state: STRING,
        updated_at: TIMESTAMP, expires_on: DATE>>
"""

CRM_ACCOUNTS_SCHEMA = """
    account_id BIGINT, account_type STRING, npi STRING, account_name STRING, address STRING,
    city STRING, zip STRING, hco_npi STRING, hco_name STRING, tier INT, is_target BOOLEAN,
    is_leader BOOLEAN,
    calls ARRAY<STRUCT<call_date: DATE, status: STRING, attendee_type: STRING>>,
    survey_targets ARRAY<STRUCT<target_id: STRING, survey_name: STRING, modified_at: TIMESTAMP>>,
    survey_answers ARRAY<STRUCT<
        target_id: STRING, question_id: STRING, question_order: INT, question_text: STRING,
        response: STRING, number_value: DOUBLE, text_value: STRING, modified_at: TIMESTAMP>>
"""

CHANNEL_FEED_SCHEMA = """
    record_id BIGINT, feed STRING, account_id BIGINT, channel_patient_id BIGINT, ndc STRING,
    event_date DATE, quantity BIGINT, postal_code STRING, fill_type STRING, returned_flag STRING,
    status_source STRING, ingestion_date DATE, is_current BOOLEAN
"""

CHANGE_REQUESTS_SCHEMA = """
    request_id BIGINT, request_name STRING, entity_type_code STRING, request_type STRING,
    status STRING, created_at TIMESTAMP, modified_at TIMESTAMP, modified_by STRING,
    subject STRUCT<
        npi: STRING, education_id: STRING, license_number: STRING, first_name: STRING,
        last_name: STRING, org_name: STRING, city: STRING, postal_code: STRING>,
    request_lines ARRAY<STRUCT<
        line_id: STRING, field_name: STRING, old_value: STRING, new_value: STRING, note: STRING,
        review: STRING, modified_at: TIMESTAMP>>,
    ingestion_date DATE
"""

WEB_SNAPSHOTS_SCHEMA = "source_page STRING, event_name STRING, click_text STRING, cumulative_value STRING, load_date DATE"

PLANS_SCHEMA = """
    plan_id BIGINT, payer_id BIGINT, payer_name STRING, parent_id BIGINT, parent_name STRING,
    insurance_group STRING, insurance_segment STRING
"""

ZIP_TERRITORY_SCHEMA = """
    zipcode STRING, city STRING, state STRING, territory_id STRING, territory_name STRING,
    region_id STRING, region_name STRING
"""

CODE_LISTS_SCHEMA = "entry_id BIGINT, list_name STRING, code STRING, code_type STRING, label STRING, category STRING"

RAW_SCHEMAS = {
    "medical_events": MEDICAL_EVENTS_SCHEMA,
    "pharmacy_events": PHARMACY_EVENTS_SCHEMA,
    "patients": PATIENTS_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
    "registry_entities": REGISTRY_ENTITIES_SCHEMA,
    "crm_accounts": CRM_ACCOUNTS_SCHEMA,
    "channel_feed": CHANNEL_FEED_SCHEMA,
    "change_requests": CHANGE_REQUESTS_SCHEMA,
    "web_snapshots": WEB_SNAPSHOTS_SCHEMA,
    "plans": PLANS_SCHEMA,
    "zip_territory": ZIP_TERRITORY_SCHEMA,
    "code_lists": CODE_LISTS_SCHEMA,
}
