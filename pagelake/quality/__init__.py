"""Read-only data quality checks for stored tables and pages."""
