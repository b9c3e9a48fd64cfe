-- uses: patient_payer_spine, report_levels
SELECT level, s.* REPLACE (if(by_territory, territory_id, 'ALL') AS territory_id, if(by_payer, payer, 'ALL') AS payer)
FROM patient_payer_spine s, report_levels
