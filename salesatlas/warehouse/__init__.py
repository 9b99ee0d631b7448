"""The star schema and the load jobs that maintain it."""
