"""Entry points that run the jobs and reports on a directory of Parquet exports.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write to an isolated
lakehouse under ``spark.checkpoint.dir`` and never modify the exports. Most functions have a
``*_SQL`` constant with an equivalent DuckDB query over the same tables, which the tests use as
the reference implementation.
"""
