-- uses: study_claims, cohort_care, patient_360_new_drug, provider_directory
WITH care AS (
    SELECT 'established' AS therapy, * FROM cohort_care
    UNION ALL
    SELECT 'new', * REPLACE (if(kind = 'NEW', 'TX', kind) AS kind) FROM study_claims
    WHERE in_long AND kind <> 'TX' AND patient_id IN (SELECT patient_id FROM patient_360_new_drug)
), taken AS (
    FROM care WHERE npi IS NULL OR npi IN (SELECT npi FROM provider_directory WHERE eligible)
), roles AS (
    SELECT therapy, patient_id, 'first_' || lower(kind) AS role, first(npi ORDER BY claim_date, npi) AS npi
    FROM taken WHERE npi IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT therapy, patient_id, 'latest_claim', first(npi ORDER BY claim_date DESC, npi NULLS FIRST)
    FROM taken GROUP BY 1, 2
    UNION ALL
    SELECT therapy, patient_id, 'latest_tx', first(npi ORDER BY claim_date DESC, npi NULLS FIRST)
    FROM taken WHERE kind = 'TX' GROUP BY 1, 2
    UNION ALL
    SELECT therapy, patient_id, 'recent_treater', first(npi ORDER BY claim_date DESC, npi DESC)
    FROM taken WHERE kind = 'TX' AND in_short AND npi IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT therapy, patient_id, 'most_seen_' || slot, npi
    FROM (
        SELECT therapy, patient_id, npi, row_number() OVER (PARTITION BY therapy, patient_id
            ORDER BY count(DISTINCT claim_date) DESC, max(claim_date) DESC, npi) AS slot
        FROM taken WHERE npi IS NOT NULL AND claim_date >= DATE '2022-08-01' GROUP BY 1, 2, 3)
    WHERE slot <= 5
)
SELECT r.therapy, r.patient_id, r.role, r.npi,
       if(trim(d.name, ' ') NOT IN ('', '-'), d.name, 'Unknown') AS provider_name,
       count(DISTINCT t.claim_date) AS visits, max(t.claim_date) AS last_visit
FROM roles r
LEFT JOIN provider_directory d ON d.npi = r.npi
LEFT JOIN taken t ON t.therapy = r.therapy AND t.patient_id = r.patient_id AND t.npi = r.npi
GROUP BY ALL
