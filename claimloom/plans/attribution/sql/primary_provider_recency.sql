-- uses: cohort_care, provider_directory, listed_providers
WITH regrouped AS (
    SELECT npi,
           CASE WHEN priority = 2 AND primary_specialty LIKE '%Pediatrics%' THEN 3
                WHEN priority = 4 AND regexp_matches(primary_specialty, 'Nurse Practitioner|Physician Assistant') THEN 5
                ELSE priority END AS priority
    FROM provider_directory JOIN listed_providers USING (npi)
)
SELECT patient_id, npi,
       ['Geneticist', 'Psychiatry & Neurology', 'Pediatrician', 'PCP', 'NPPA', 'Others'][priority] AS specialty,
       claim_date AS last_visit
FROM cohort_care JOIN regrouped USING (npi)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY priority, claim_date DESC, npi) = 1
