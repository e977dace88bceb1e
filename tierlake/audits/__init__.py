"""Read-only reports on data quality and lake consistency."""
