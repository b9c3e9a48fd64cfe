-- uses: study_claims, provider_directory
WITH on_drug AS (
    SELECT patient_id,
           CASE WHEN count(DISTINCT claim_date) FILTER (label = 'specific') >= 2 THEN 'Specified'
                WHEN count(DISTINCT claim_date) FILTER (label = 'unspecific') >= 2 THEN 'Incremental' END AS new_tier,
           min(claim_date) FILTER (kind = 'NEW') AS new_first_date,
           max(claim_date) FILTER (kind = 'NEW') AS new_latest_date,
           count(DISTINCT claim_date) FILTER (kind = 'NEW') AS new_fills, bool_or(kind = 'NEW' AND by_ndc) AS new_by_ndc
    FROM study_claims WHERE in_long GROUP BY patient_id
), picks AS (
    SELECT patient_id, npi AS new_primary_npi, territory_id AS new_territory_id
    FROM study_claims JOIN provider_directory USING (npi)
    WHERE in_long AND eligible AND kind IN ('DX', 'NEW')
    GROUP BY patient_id, npi, territory_id, priority
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY priority, count(DISTINCT claim_date) DESC, max(claim_date) DESC, npi) = 1
)
SELECT * FROM on_drug LEFT JOIN picks USING (patient_id) WHERE new_tier IS NOT NULL AND new_fills > 0
