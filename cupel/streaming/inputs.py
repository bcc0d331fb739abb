"""Streaming input schemas and a Parquet file stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.session import configure

_COMMON_FIELDS_DDL = (
    "user_id bigint, event_type string, amount decimal(18,2), parent_event_id string, "
    "device_id string, app struct<platform: string, app_version: string>, tags array<string>, "
    "note string"
)

RAW_LINES_SCHEMA = (
    "source_file string, line_no bigint, delivered_at timestamp, raw_line string"
)
RAW_MESSAGES_SCHEMA = f"event_id string, event_time string, {_COMMON_FIELDS_DDL}, source_file string, delivered_at timestamp"
BRONZE_ROWS_SCHEMA = (
    f"event_id string, event_time timestamp, {_COMMON_FIELDS_DDL}, "
    "_ingested_at timestamp, _source_file string"
)
SILVER_ROWS_SCHEMA = f"{BRONZE_ROWS_SCHEMA}, _silver_processed_at timestamp"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, regardless of file age."""
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if max_bytes_per_trigger:
        options["maxBytesPerTrigger"] = max_bytes_per_trigger
    return configure(spark).readStream.load(folder, "parquet", schema, **options)
