"""Monthly refresh orchestration across subject areas, from raw feeds to data quality checks."""
