-- uses: diagnosis_credits
SELECT account AS hco_npi, * EXCLUDE (level, account) FROM diagnosis_credits WHERE level = 'HCO'
