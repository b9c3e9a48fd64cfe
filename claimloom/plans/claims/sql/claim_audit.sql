-- uses: study_claims, provider_directory
SELECT s.feed, s.claim_id, s.label, s.patient_id, s.claim_date, s.npi, s.in_long AS date_ok,
       s.npi IS NULL OR coalesce(d.eligible, false) AS provider_ok, s.claim_date > DATE '2026-09-16' AS is_future,
       CASE WHEN NOT date_ok THEN 'EXCLUDED_DATE' WHEN NOT provider_ok THEN 'EXCLUDED_PROVIDER'
            ELSE 'INCLUDED' END AS verdict
FROM study_claims s
LEFT JOIN provider_directory d ON d.npi = s.npi
