"""Readers for raw files, incremental table loads and Parquet exports."""
