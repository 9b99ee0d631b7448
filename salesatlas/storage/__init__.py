"""Storage layer: published Parquet tables, file exports and shared scratch space."""
