"""Reading the raw tables and storing results."""
