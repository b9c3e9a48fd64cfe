-- uses: cohort_care, provider_directory, primary_provider
WITH reach AS (
    SELECT level, if(level = 'HCP', npi, hco_npi) AS account_npi,
           count(DISTINCT patient_id) FILTER (kind = 'DX') AS dx_patients,
           count(DISTINCT patient_id) FILTER (kind = 'TX') AS tx_patients, count(DISTINCT patient_id) AS all_patients
    FROM cohort_care JOIN provider_directory USING (npi), (VALUES ('HCP'), ('HCO')) levels(level)
    GROUP BY 1, 2
)
SELECT *,
       (SELECT count(*) FROM primary_provider p
        WHERE if(level = 'HCP', p.primary_npi, p.hco_npi) = account_npi) AS attributed_patients,
       (SELECT min(tier) FROM crm_accounts a WHERE a.npi = account_npi) AS tier
FROM reach
WHERE account_npi IS NOT NULL
