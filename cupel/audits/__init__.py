"""Read-only data quality reports for the feeds and layers."""
