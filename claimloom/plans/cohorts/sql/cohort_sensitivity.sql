-- uses: claim_codes, study_claims, listed_providers
WITH variants AS (
    FROM (VALUES (1), (2)) a(min_dates), (VALUES (true), (false)) b(windowed),
         (VALUES (true), (false)) c(paid_only), (VALUES (true), (false)) d(treated_only)
), taken AS (
    SELECT v.*, c.patient_id, c.npi
    FROM variants v, claim_codes c
    WHERE c.code_type = 'DX' AND c.code = 'E761'
      AND (NOT windowed OR c.claim_date BETWEEN DATE '2020-08-01' AND DATE '2025-11-30')
      AND (NOT paid_only OR c.result = 'PAID')
      AND (NOT treated_only OR c.patient_id IN (
          SELECT patient_id FROM study_claims
          WHERE kind = 'TX' AND claim_date BETWEEN DATE '2023-08-01' AND DATE '2025-11-30'))
    QUALIFY count(DISTINCT c.claim_date) OVER (
        PARTITION BY min_dates, windowed, paid_only, treated_only, c.patient_id) >= min_dates
)
SELECT min_dates, windowed, paid_only, treated_only, count(DISTINCT patient_id) AS patients,
       count(DISTINCT taken.npi) AS hcps, count(DISTINCT p.hco_primary_npi) AS hcos
FROM variants
LEFT JOIN taken USING (min_dates, windowed, paid_only, treated_only)
LEFT JOIN listed_providers p ON p.npi = taken.npi
GROUP BY ALL
