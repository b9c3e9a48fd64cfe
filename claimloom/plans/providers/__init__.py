"""Provider and organisation master data from the claims feed, the registry and the CRM account list."""
