-- uses: unify_claims, study_claims, provider_directory
WITH care AS (
    FROM study_claims WHERE in_long AND kind IN ('DX', 'TX')
), flags AS (
    SELECT patient_id, bool_or(label = 'specific') AS dx, bool_or(label = 'legacy' AND in_short) AS tx,
           patient_id IN (SELECT patient_id FROM unify_claims
                          WHERE procedure_code LIKE 'J%' AND procedure_code <> 'J1743') AS injected
    FROM care GROUP BY patient_id
), attributed AS (
    SELECT patient_id, dx, tx, injected, first(npi ORDER BY priority, claim_date DESC, npi) AS npi
    FROM care JOIN provider_directory USING (npi) JOIN flags USING (patient_id)
    WHERE dx OR tx
    GROUP BY ALL
), leaders AS (
    SELECT npi FROM crm_accounts WHERE is_leader AND npi NOT IN ('', '-')
), listed AS (
    SELECT npi, npi IN (FROM leaders) AS is_leader FROM (SELECT npi FROM attributed UNION FROM leaders)
)
SELECT npi, is_leader, count(*) FILTER (dx) AS diagnosed, count(*) FILTER (tx) AS treated,
       count(*) FILTER (dx AND tx) AS diagnosed_treated, count(*) FILTER (dx AND NOT tx AND injected) AS other_drug,
       specialty, hco_npi, territory_id
FROM listed
LEFT JOIN attributed USING (npi)
LEFT JOIN provider_directory USING (npi)
GROUP BY ALL
