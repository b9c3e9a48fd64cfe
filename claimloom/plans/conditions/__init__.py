"""Comorbidity studies: condition prevalence, age at onset and co-occurrence."""
