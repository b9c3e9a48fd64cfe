"""Patient-to-provider attribution and patient reach per provider."""
