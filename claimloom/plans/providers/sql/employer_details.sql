-- uses: organization_master, listed_providers
SELECT npi AS hco_npi, coalesce(m.name, p.organization_name) AS hco_name,
       if(m.zip IS NULL, p.address, m.address) AS hco_address, coalesce(m.zip, p.zip5) AS hco_zip
FROM (FROM organization_master WHERE is_main) m
FULL JOIN listed_providers p USING (npi)
