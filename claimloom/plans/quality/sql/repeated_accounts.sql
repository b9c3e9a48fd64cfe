SELECT *, count(*) OVER (PARTITION BY npi) AS copies
FROM (SELECT lower(trim(npi, ' ')) AS npi, account_id, account_type, account_name, hco_npi FROM crm_accounts)
WHERE npi NOT IN ('', '-', 'null', 'n/a')
QUALIFY copies > 1
