-- uses: study_claims, listed_providers, patient_profile
WITH diagnoses AS (
    SELECT s.*, p.hco_primary_npi, s.claim_date = min(s.claim_date) OVER (PARTITION BY s.patient_id) AS on_first_day
    FROM study_claims s
    LEFT JOIN listed_providers p ON p.npi = s.npi
    WHERE s.label = 'specific'
), pairs AS (
    SELECT level, if(level = 'HCP', npi, hco_primary_npi) AS account, patient_id, bool_or(on_first_day) AS was_first,
           bool_or(on_first_day AND in_short) AS was_recent, year(min(claim_date)) AS first_year
    FROM diagnoses, (VALUES ('HCP'), ('HCO')) levels(level)
    GROUP BY 1, 2, 3
)
SELECT level, account, count(*) AS patients, count(*) FILTER (was_first) AS first_diagnosed,
       count(*) FILTER (was_recent) AS recently_first_diagnosed,
       count(*) FILTER (first_year - birth_year BETWEEN 0 AND 10) AS aged_0_10,
       count(*) FILTER (first_year - birth_year > 10) AS aged_11_plus
FROM pairs
LEFT JOIN patient_profile USING (patient_id)
WHERE account IS NOT NULL
GROUP BY level, account
