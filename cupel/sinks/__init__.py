"""Sinks for Parquet catalog tables: replace, append, upsert and selective partition overwrite."""
