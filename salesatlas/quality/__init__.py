"""Data quality checks that emulate database constraints and validate a loaded warehouse."""
