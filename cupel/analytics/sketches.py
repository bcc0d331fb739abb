"""Approximate distinct users, amount quantiles and hot keys using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import quoted
from cupel.functions.periods import get_reporting_periods
from cupel.operators.revenue import is_revenue
from cupel.operators.summary import SUMMARY_KEY, with_event_date

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_USER_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of at most 0.04% with 99% confidence.
_AMOUNT_SKETCH_SIZE = 8192

# Pre-merge the per-task sketches in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog sketch of users per date and type."""
    user_sketch = F.hll_sketch_agg("user_id", _USER_SKETCH_BITS)
    grouped = with_event_date(events).groupBy(*SUMMARY_KEY)
    return grouped.agg(F.count("*").alias("event_count"), user_sketch.alias("users"))


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated distinct users by day, week, month and all time."""
    return (
        sketches.select("*", F.inline(get_reporting_periods(F.col("event_date"))))
        .groupBy("grain", "period_start", "event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_amount_quantiles(
    events: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate amount quantiles per month and revenue type, with the exact count, min and max.

    The sketch stores integer cents, so each estimate is an amount present in the data. Spark's
    ``percentile_approx`` uses doubles, which cannot represent the largest amounts exactly.
    """
    group_cols = ["month_start", "event_type"]
    cents = (F.col("amount") * 100).cast("bigint")
    amount_type = events.schema["amount"].dataType
    sketch = F.kll_merge_agg_bigint("sketch", _AMOUNT_SKETCH_SIZE)
    estimates = [
        (
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank)).cast("decimal(20,0)")
            / 100
        )
        .cast(amount_type)
        .alias(name)
        for name, rank in quantiles.items()
    ]
    return (
        events.filter(is_revenue() & F.col("amount").isNotNull())
        .withColumn("month_start", F.trunc("event_time", "month"))
        .groupBy(*group_cols, F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("count"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            F.kll_sketch_agg_bigint(cents, _AMOUNT_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("amount_count"),
            F.min("lowest").alias("min_amount"),
            *estimates,
            F.max("highest").alias("max_amount"),
        )
    )


def find_hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find each column's values that occur in at least ``min_share`` of rows, in a single scan.

    Counts are accurate to within ``tolerance`` times the row count, and values with a share below
    ``min_share - tolerance`` are excluded. Only fixed-size frequent-item sketches are shuffled.
    """
    # The sketch error is at most 3.5 / max_tracked of the row count, under half the tolerance.
    max_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance)) + 1
    aliases = {name: f"_{position}" for position, name in enumerate(columns)}
    partial_sketches = [
        F.expr(f"approx_top_k_accumulate({quoted(name)}, {max_tracked}) AS {alias}")
        for name, alias in aliases.items()
    ]
    estimates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({alias}, {max_tracked}), {top_k})"
            )
            .cast("array<struct<key_value: string, approx_rows: bigint>>")
            .alias("values"),
        )
        for name, alias in aliases.items()
    ]
    return (
        df.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("total"), *partial_sketches)
        # Without a grouping key, empty partitions would merge zero sketches, which fails in Spark.
        .groupBy(F.lit("all"))
        .agg(F.sum("total").alias("total"), F.array(*estimates).alias("found"))
        .select("total", F.inline("found"))
        .select("total", "column_name", F.inline("values"))
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("approx_rows") >= F.col("total") * (min_share - tolerance / 2))
        .drop("total")
    )
