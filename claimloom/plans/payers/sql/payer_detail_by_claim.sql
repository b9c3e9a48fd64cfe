-- uses: claims_by_level, cohort_care
SELECT level, territory_id, payer, account_type,
       coalesce(if(account_type = 'HCP', npi, hco_npi), 'Unknown') AS account_npi,
       count(DISTINCT patient_id) AS patients, count(*) AS claims, max(claim_date) AS last_tx_date
FROM claims_by_level SEMI JOIN (FROM cohort_care WHERE kind = 'TX') USING (feed, claim_id),
     (VALUES ('HCP'), ('HCO')) kinds(account_type)
GROUP BY ALL
