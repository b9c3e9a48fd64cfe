-- uses: study_claims, listed_providers, territory_map
WITH pairs AS (
    SELECT s.org_npi AS billing_npi, s.patient_id,
           string_agg(DISTINCT m.letter, ',' ORDER BY m.letter) AS confidences, count(*) AS claims
    FROM study_claims s
    JOIN (SELECT DISTINCT medical_event_id, nullif(left(billing_npi_confidence, 1), '') AS letter FROM medical_events) m
      ON m.medical_event_id = s.claim_id
    WHERE s.feed = 'medical' AND s.label = 'legacy' AND s.org_npi IS NOT NULL
      AND s.claim_date BETWEEN DATE '2020-08-01' AND DATE '2025-07-31'
    GROUP BY 1, 2
)
SELECT pairs.*, count(*) OVER (PARTITION BY billing_npi) AS org_patients, p.organization_name, t.territory_id
FROM pairs
LEFT JOIN listed_providers p ON p.npi = billing_npi
LEFT JOIN territory_map t ON t.zip5 = p.zip5
