"""Payer analytics: covered lives, the payer master table and its drill-downs."""
