-- uses: study_claims, listed_providers
SELECT p.npi, p.organization_name, coalesce(p.primary_specialty, 'Unknown') AS specialty,
       p.address, p.city, p.state, p.zip5 AS zip, bool_or(s.feed = 'medical') AS bills,
       bool_or(s.feed = 'pharmacy') AS dispenses, count(DISTINCT s.patient_id) AS patients
FROM study_claims s
JOIN listed_providers p ON p.npi = s.org_npi AND p.provider_type = 'ORGANIZATION'
WHERE s.kind = 'TX' AND s.claim_date BETWEEN DATE '2023-08-01' AND DATE '2025-11-30'
GROUP BY ALL
