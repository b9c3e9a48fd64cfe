WITH person AS (
    SELECT patient_id, year(patient_yob)::INTEGER AS birth_year, upper(trim(patient_gender, ' ')) AS gender
    FROM patients
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY patient_yob NULLS LAST, gender NULLS LAST) = 1
), home AS (
    SELECT patient_id, g.patient_state AS state, g.patient_zip AS zip3
    FROM (SELECT patient_id, unnest(geography) AS g FROM patients)
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY g.valid_to_date DESC NULLS LAST, state NULLS LAST, zip3 NULLS LAST) = 1
)
SELECT patient_id, birth_year, gender, 2026 - birth_year AS age,
       CASE WHEN age < 5 THEN '<5' WHEN age < 11 THEN '5-10' WHEN age < 17 THEN '11-16' WHEN age >= 17 THEN '17+'
            ELSE 'Unknown' END AS age_band,
       state, zip3,
       coalesce(state IN (SELECT code FROM code_lists WHERE list_name = 'screening_state'), false) AS screening_state
FROM person
LEFT JOIN home USING (patient_id)
