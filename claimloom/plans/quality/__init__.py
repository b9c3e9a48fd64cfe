"""Data quality checks for stored tables and manually maintained reference data."""
