"""Readers for tables, change feeds, databases and raw files. Schemas are explicit, not inferred."""
