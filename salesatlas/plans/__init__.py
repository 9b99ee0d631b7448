"""End-to-end jobs, from raw files on a shared file system to published tables and exports."""
