-- uses: study_claims, provider_directory
WITH picks AS (
    SELECT patient_id, y, npi
    FROM study_claims JOIN provider_directory USING (npi), range(2021, 2026) years(y)
    WHERE eligible AND kind IN ('DX', 'TX') AND claim_date BETWEEN make_date(y - 5, 8, 1) AND make_date(y, 7, 31)
    GROUP BY patient_id, y, npi, priority
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, y ORDER BY priority, count(DISTINCT claim_date) DESC, max(claim_date) DESC, npi) = 1
)
SELECT patient_id, max(npi) FILTER (y = 2021) AS npi_2021, max(npi) FILTER (y = 2022) AS npi_2022,
       max(npi) FILTER (y = 2023) AS npi_2023, max(npi) FILTER (y = 2024) AS npi_2024,
       max(npi) FILTER (y = 2025) AS npi_2025, count(DISTINCT npi)::INTEGER AS distinct_providers
FROM picks
GROUP BY patient_id
