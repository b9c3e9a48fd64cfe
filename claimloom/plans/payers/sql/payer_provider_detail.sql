-- uses: spine_by_level, study_claims, unify_claims, data_cutoff
WITH treated AS (
    SELECT patient_id, count(DISTINCT feed || claim_id) AS treatments, max(claim_date) AS last_tx
    FROM study_claims WHERE in_long AND kind IN ('TX', 'NEW') GROUP BY patient_id
), denied AS (
    SELECT patient_id, count(*) AS rejections
    FROM unify_claims
    WHERE result = 'REJECTED' AND claim_date BETWEEN DATE '2020-08-01' AND (SELECT cutoff FROM data_cutoff)
      AND ndc IN (SELECT code FROM code_lists WHERE list_name = 'study' AND code_type = 'NDC')
    GROUP BY patient_id
), grouped AS (
    SELECT level, territory_id, payer, account_type,
           coalesce(if(account_type = 'HCP', primary_npi, hco_npi), 'Unknown') AS account_npi, count(*) AS patients,
           coalesce(sum(treatments), 0)::BIGINT AS claims, max(last_tx) AS last_tx_date,
           coalesce(sum(rejections), 0)::BIGINT AS denials
    FROM spine_by_level LEFT JOIN treated USING (patient_id) LEFT JOIN denied USING (patient_id),
         (VALUES ('HCP'), ('HCO')) kinds(account_type)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, round(10000 * denials / greatest(claims + denials, 1)) / 100 AS denial_rate FROM grouped
