"""Streaming data quality monitoring for the raw message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.conversion import parse_iso_timestamp
from cupel.functions.numbers import percent_valid
from cupel.lakehouse import Lakehouse
from cupel.session import with_settings
from cupel.sinks.table import Table
from cupel.sinks.upsert import upsert
from cupel.sinks.writer import TableWriter
from cupel.streaming.batches import start_foreach_batch

# State is only a few counters per window, and rows are partially aggregated before the shuffle.
_STATE_PARTITIONS = 2


def quality_by_window(messages: DataFrame, length: str = "4 hours") -> DataFrame:
    """Count messages and their missing or malformed fields per delivery-time window."""
    missing_id = F.col("event_id").isNull()
    missing_time = F.col("event_time").isNull()
    invalid_time = F.col("parsed_time").isNull()
    return (
        messages.withColumn("parsed_time", parse_iso_timestamp(F.col("event_time")))
        .groupBy(F.window("delivered_at", length).start.alias("window_start"))
        .agg(
            F.count("*").alias("total"),
            F.count_if(missing_id).alias("missing_id"),
            F.count_if(missing_time).alias("missing_time"),
            F.count_if(invalid_time & ~missing_time).alias("malformed_time"),
            F.count_if(missing_id | invalid_time).alias("invalid"),
        )
        .withColumn("pct_valid", percent_valid(F.col("total"), F.col("invalid")))
    )


def get_monitor_table(lake: Lakehouse) -> Table:
    """Return the output table of ``monitor_quality``."""
    return lake.beside_events("bronze", "quality")


def monitor_quality(
    lake: Lakehouse,
    messages: DataFrame,
    length: str = "4 hours",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated windows into the monitor table."""

    def upsert_batch(
        writer: TableWriter, batch_df: DataFrame, batch_number: int
    ) -> None:
        upsert(writer, batch_df, ["window_start"], positions={"stream": batch_number})

    configured_df = with_settings(
        messages, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    )
    metrics_df = quality_by_window(configured_df, length)
    return start_foreach_batch(
        metrics_df, get_monitor_table(lake), "stream", upsert_batch, every=every
    )
