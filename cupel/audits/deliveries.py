"""Audits of Bronze deliveries: column profiles, duplicates, file lineage and ingestion lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.events import (
    DELIVERY_COLUMNS,
    DELIVERY_ORDER,
    EVENT_COLUMNS,
    EVENT_VALUE_COLUMNS,
    LOAD_ID,
)
from cupel.functions.columns import pack_columns, quoted
from cupel.functions.conversion import normalize_text
from cupel.functions.numbers import TOTAL_TYPE, zero_if_null
from cupel.operators.dedup import get_latest_valid_events
from cupel.operators.revenue import is_revenue
from cupel.operators.running import exact_percentiles
from cupel.operators.validation import is_valid, filter_valid_rows
from cupel.scratch import materialize

PROFILED_COLUMNS = (*EVENT_COLUMNS, "parent_event_id", "device_id")

# Freshness thresholds and the lag above which an event is late, in seconds.
FRESH_LAG_SECONDS = 30 * 60
ACCEPTABLE_LAG_SECONDS = 4 * 60 * 60
LATE_LAG_SECONDS = 24 * 60 * 60


def profile_columns(
    bronze_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute null count, exact distinct count and top value frequency per ingest date and column.

    Defaults to the ``PROFILED_COLUMNS`` present in the feed. One grouping set per column counts
    all values in a single scan while preserving each column's type.
    """
    columns = columns or [
        name for name in PROFILED_COLUMNS if name in bronze_df.columns
    ]
    value_cols = [F.col(quoted(name)) for name in columns]
    column_name = F.coalesce(
        *[F.when(F.grouping(quoted(name)) == 0, name) for name in columns]
    )
    has_value = F.greatest(F.lit(False), *[col.isNotNull() for col in value_cols])
    frequencies_df = (
        bronze_df.withColumn("ingest_date", F.to_date("_ingested_at"))
        .groupingSets(
            [["ingest_date", col] for col in value_cols], "ingest_date", *value_cols
        )
        .agg(column_name.alias("column_name"), F.count("*").alias("_rows"))
    )
    return frequencies_df.groupBy("ingest_date", "column_name").agg(
        F.sum("_rows").alias("row_count"),
        zero_if_null(F.sum(F.when(~has_value, F.col("_rows")))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        zero_if_null(F.max(F.when(has_value, F.col("_rows")))).alias("top_count"),
    )


def find_duplicate_deliveries(bronze_df: DataFrame) -> DataFrame:
    """Return events delivered more than once, with their distinct run, file and version counts.

    A single version indicates plain retries. ``tied_conflict`` flags events whose max and min
    versions differ within the latest run, where ingest time cannot break the tie.
    Most events arrive once, so an ID-only count filters them out before the expensive aggregation.
    The duplicate IDs are materialized so that adaptive execution can split the join on a hot key.
    """
    valid_df = filter_valid_rows(bronze_df).select(*DELIVERY_COLUMNS)
    duplicate_ids_df = materialize(
        valid_df.groupBy("event_id").count().filter("count > 1").drop("count")
    )
    ingest_micros = F.unix_micros("_ingested_at")
    max_version = F.max(F.struct(ingest_micros, "version")).version
    min_version = F.min(F.struct(-ingest_micros, "version")).version
    return (
        valid_df.join(duplicate_ids_df, "event_id", "left_semi")
        .withColumn("version", pack_columns(EVENT_VALUE_COLUMNS))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("_ingested_at").alias("runs"),
            F.count_distinct("_source_file").alias("files"),
            F.count_distinct("version").alias("versions"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
            (max_version != min_version).alias("tied_conflict"),
        )
    )


def find_near_duplicate_ids(events_df: DataFrame) -> DataFrame:
    """Find event IDs that differ only in ASCII case or surrounding spaces.

    Deduplication compares IDs exactly, so an event is double-counted if its producer alters the ID
    on a retry. ``surplus_revenue`` is the revenue from all variants except the latest.
    """
    revenue = zero_if_null(F.when(is_revenue(), F.col("amount")))
    latest_revenue = F.max_by(revenue, pack_columns(DELIVERY_ORDER))
    return (
        events_df.groupBy(normalize_text(F.col("event_id")).alias("tidy_id"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum(revenue).alias("total"),
            latest_revenue.alias("latest"),
        )
        .filter("spellings > 1")
        .selectExpr(
            "tidy_id",
            "spellings",
            f"CAST(total - latest AS {TOTAL_TYPE}) AS surplus_revenue",
        )
    )


def compute_file_lineage(bronze_df: DataFrame) -> DataFrame:
    """Count the rows per source file that are rejected, superseded and retained in Silver."""
    delivered_df = bronze_df.groupBy("_source_file").agg(
        F.count_distinct("_ingested_at").alias("loads"),
        F.count("*").alias("row_count"),
        F.count_if(~is_valid()).alias("invalid_rows"),
    )
    retained_df = (
        get_latest_valid_events(bronze_df)
        .groupBy("_source_file")
        .agg(F.count("*").alias("kept"), F.sum("amount").alias("kept_amount"))
    )
    return delivered_df.join(retained_df, "_source_file", "left").select(
        *delivered_df.columns,
        (F.col("row_count") - F.col("invalid_rows") - zero_if_null("kept")).alias(
            "superseded_rows"
        ),
        zero_if_null("kept").alias("kept_rows"),
        "kept_amount",
    )


def get_first_arrivals(bronze_df: DataFrame) -> DataFrame:
    """Return ``_ingested_at``, ``event_time`` and ``lag`` for each event's first valid delivery.

    The lag is in seconds, rounded down, and is negative for future-dated events. Ties within a
    run are broken by the latest event time, which gives the shortest lag.
    """
    lag_micros = F.unix_micros("_ingested_at") - F.unix_micros("event_time")
    first_delivery = F.min(
        F.struct("_ingested_at", lag_micros.alias("micros"), "event_time")
    )
    return (
        filter_valid_rows(bronze_df)
        .groupBy("event_id")
        .agg(first_delivery.alias("first"))
        .select("first.*")
        .withColumn("lag", F.unix_seconds(F.timestamp_micros("micros")))
        .drop("micros")
    )


def compute_freshness(bronze_df: DataFrame) -> DataFrame:
    """Compute exact ingestion lag metrics per ingest date for the events first seen on that date."""
    ingest_date = F.to_date("_ingested_at").alias("ingest_date")
    lag_counts_df = materialize(
        get_first_arrivals(bronze_df).groupBy(ingest_date, "lag").count()
    )
    lag = F.col("lag")
    buckets = {
        "event_count": F.lit(True),
        "future_events": lag < 0,
        "within_30_min": lag.between(0, FRESH_LAG_SECONDS),
        "within_4_hours": lag.between(0, ACCEPTABLE_LAG_SECONDS),
        "late_events": lag > LATE_LAG_SECONDS,
    }
    bucket_counts_df = lag_counts_df.groupBy("ingest_date").agg(
        *[
            zero_if_null(F.sum(F.when(condition, F.col("count")))).alias(name)
            for name, condition in buckets.items()
        ],
        F.max(lag).alias("max_lag_seconds"),
    )
    percentiles = {"p50_lag_seconds": 50, "p95_lag_seconds": 95}
    percentiles_df = exact_percentiles(
        lag_counts_df, ["ingest_date"], "lag", percentiles
    )
    return bucket_counts_df.join(percentiles_df, "ingest_date").select(
        "ingest_date", *buckets, *percentiles, "max_lag_seconds"
    )


def compute_completeness(bronze_df: DataFrame) -> DataFrame:
    """Compute first-arrival counts and cumulative completeness by event date and days late.

    This shows how long a Gold date keeps changing, and therefore when it is safe to finalize.
    Events that arrive before their event date count as on time.
    """
    event_date = F.to_date("event_time")
    days_late = F.greatest(F.datediff("_ingested_at", event_date), F.lit(0))
    date_window = Window.partitionBy("event_date")
    cumulative_count = F.sum("event_count").over(date_window.orderBy("days_late"))
    return (
        get_first_arrivals(bronze_df)
        .groupBy(event_date.alias("event_date"), days_late.alias("days_late"))
        .agg(F.count("*").alias("event_count"))
        .withColumn("events_so_far", cumulative_count)
        .withColumn(
            "completeness",
            F.col("events_so_far") / F.sum("event_count").over(date_window),
        )
    )


def compute_feed_overlap(bronze_df: DataFrame) -> DataFrame:
    """Count rows, event IDs and IDs shared with another feed, per feed and date."""
    feed = F.substring_index(LOAD_ID, "-", 1).alias("feed")
    id_totals_df = bronze_df.groupBy("event_id", feed, "date").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    # Pre-aggregation leaves one row per ID, feed and date, so the window is safe even for hot keys.
    id_window = Window.partitionBy("event_id")
    is_shared = F.min("feed").over(id_window) < F.max("feed").over(id_window)
    return (
        id_totals_df.withColumn("is_shared", F.col("event_id").isNotNull() & is_shared)
        .groupBy("feed", "date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("event_id").alias("event_ids"),
            F.count_if("is_shared").alias("shared_ids"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        )
    )
