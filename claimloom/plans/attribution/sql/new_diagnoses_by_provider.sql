-- uses: diagnosis_credits
SELECT account AS npi, * EXCLUDE (level, account) FROM diagnosis_credits WHERE level = 'HCP'
