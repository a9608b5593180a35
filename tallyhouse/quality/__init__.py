"""Read-only data quality checks for deliveries, layers and runs."""
