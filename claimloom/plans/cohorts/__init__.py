"""Cohort definitions and sensitivity analysis of cohort sizes."""
