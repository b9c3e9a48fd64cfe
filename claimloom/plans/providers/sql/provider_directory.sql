-- uses: listed_providers, territory_map
SELECT p.npi, coalesce(p.first_name || ' ' || p.last_name, p.first_name, p.last_name) AS name,
       CASE WHEN p.primary_specialty LIKE '%Genetic%' OR p.secondary_specialty LIKE '%Genetic%' THEN 1
            WHEN regexp_matches(p.primary_specialty, 'Psychiatry & Neurology|Neurological Surgery')
                 OR p.secondary_specialty LIKE '%Neurodevelopmental Disabilities%' THEN 2
            WHEN p.primary_specialty LIKE '%Pediatrics%' THEN 3
            WHEN regexp_matches(p.primary_specialty, '(Internal|Family) Medicine')
                 OR regexp_matches(p.secondary_specialty, '(Internal|Family) Medicine') THEN 4
            WHEN regexp_matches(p.primary_specialty, 'Nurse Practitioner|Physician Assistant') THEN 5
            ELSE 6 END AS priority,
       ['Geneticist', 'Psychiatry & Neurology', 'Pediatrician', 'PCP', 'NPPA', 'Others'][priority] AS specialty,
       coalesce(p.primary_specialty IS NOT NULL
                AND p.primary_specialty NOT IN (SELECT code FROM code_lists WHERE list_name = 'denied_specialty')
                OR p.secondary_specialty IN (SELECT code FROM code_lists WHERE list_name = 'allowed_specialty'),
                false) AS eligible,
       p.hco_primary_npi AS hco_npi, t.territory_id
FROM listed_providers p
LEFT JOIN listed_providers o ON o.npi = p.hco_primary_npi
LEFT JOIN territory_map t ON t.zip5 = coalesce(o.zip5, p.zip5)
WHERE p.provider_type = 'INDIVIDUAL'
