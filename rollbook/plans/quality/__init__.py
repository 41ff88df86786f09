"""Read-only data quality reports on the raw data."""
