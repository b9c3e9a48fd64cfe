-- uses: unify_claims, provider_directory, canonical_payers, report_levels
SELECT level, if(by_territory, coalesce(d.territory_id, 'Unknown'), 'ALL') AS territory_id,
       if(by_payer, coalesce(p.payer, 'Unknown'), 'ALL') AS payer, d.hco_npi, c.*
FROM unify_claims c
LEFT JOIN provider_directory d ON d.npi = c.npi
LEFT JOIN canonical_payers p ON p.plan_id = c.plan_id, report_levels
