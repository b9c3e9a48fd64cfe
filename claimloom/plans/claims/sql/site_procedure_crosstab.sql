-- uses: claim_extract
SELECT if(grouping(site) = 1, 'Total', site) AS site,
       count(*) FILTER (procedure_code = 'J1743') AS p_j1743,
       count(*) FILTER (procedure_code = '96365') AS p_96365,
       count(*) FILTER (procedure_code = '96366') AS p_96366,
       count(*) FILTER (procedure_code = '99601') AS p_99601,
       count(*) FILTER (procedure_code = '99602') AS p_99602,
       count(*) FILTER (procedure_code = 'S9357') AS p_s9357,
       count(*) FILTER (procedure_code = 'S9379') AS p_s9379,
       count(*) FILTER (procedure_code = '38206') AS p_38206,
       count(*) FILTER (procedure_code = '38230') AS p_38230,
       count(*) FILTER (procedure_code = '38232') AS p_38232,
       count(*) FILTER (procedure_code = '38240') AS p_38240,
       count(*) FILTER (procedure_code = '38241') AS p_38241,
       count(*) FILTER (procedure_code = '38242') AS p_38242,
       count(*) FILTER (procedure_code = '38243') AS p_38243,
       count(*) FILTER (procedure_code = '38250') AS p_38250,
       count(*) AS total
FROM claim_extract
WHERE procedure_code IN ('J1743', '96365', '96366', '99601', '99602', 'S9357', 'S9379',
                         '38206', '38230', '38232', '38240', '38241', '38242', '38243', '38250')
GROUP BY ROLLUP (site)
