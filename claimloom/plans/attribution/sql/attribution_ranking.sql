-- uses: cohort_care, provider_directory
WITH pairs AS (
    SELECT patient_id, npi, priority, count(DISTINCT claim_date) AS visits,
           count(DISTINCT claim_date) FILTER (kind = 'DX') AS dx_visits,
           count(DISTINCT claim_date) FILTER (kind = 'TX') AS tx_visits,
           min(claim_date) AS first_visit, max(claim_date) AS last_visit
    FROM cohort_care
    JOIN provider_directory USING (npi)
    WHERE eligible
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id ORDER BY priority, visits DESC, last_visit DESC, npi)::INTEGER AS rank
    FROM pairs
)
SELECT r.*,
       CASE WHEN r.rank = 1 THEN 'selected' WHEN r.priority <> w.priority THEN 'specialty'
            WHEN r.visits <> w.visits THEN 'visits' WHEN r.last_visit <> w.last_visit THEN 'recency'
            ELSE 'npi' END AS reason
FROM ranked r
JOIN ranked w ON w.patient_id = r.patient_id AND w.rank = 1
