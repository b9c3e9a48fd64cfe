"""Workflow for provider master data change requests, from ingestion to closure."""
