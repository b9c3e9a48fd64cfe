-- uses: provider_roles
SELECT * EXCLUDE (therapy) FROM provider_roles WHERE therapy = 'new'
