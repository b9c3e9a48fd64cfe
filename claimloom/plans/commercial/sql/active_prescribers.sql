-- uses: study_claims, provider_directory
SELECT DISTINCT claim_date AS day, npi, territory_id
FROM study_claims JOIN provider_directory USING (npi)
WHERE kind = 'NEW'
