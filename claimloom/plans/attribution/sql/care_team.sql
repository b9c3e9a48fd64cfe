-- uses: cohort_care
SELECT patient_id, kind,
       row_number() OVER (PARTITION BY patient_id, kind ORDER BY count(DISTINCT claim_date) DESC, npi)::INTEGER AS slot,
       npi, count(DISTINCT claim_date) AS visits, min(claim_date) AS first_visit, max(claim_date) AS last_visit,
       patient_visits
FROM (SELECT *, count(DISTINCT claim_date) OVER (PARTITION BY patient_id, kind) AS patient_visits FROM cohort_care)
WHERE npi IS NOT NULL
GROUP BY patient_id, kind, npi, patient_visits
QUALIFY slot <= 3
