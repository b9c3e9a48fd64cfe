SELECT * REPLACE (nullif(nullif(npi, ''), '-') AS npi, nullif(nullif(hco_npi, ''), '-') AS hco_npi,
                  nullif(nullif(hco_name, ''), '-') AS hco_name),
       lpad(nullif(left(regexp_replace(zip, '[^0-9]', '', 'g'), 5), ''), 5, '0') AS zip5
FROM crm_accounts
