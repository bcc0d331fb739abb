"""Row count reconciliation and control totals for stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.events import AUDIT_COLUMNS, START_DATE
from cupel.operators.revenue import is_revenue
from cupel.operators.validation import is_valid


def count_rows_by_stage(
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    staging: DataFrame,
    mart: DataFrame,
    start_date: date = START_DATE,
) -> DataFrame:
    """Count the rows each stage read, rejected, collapsed (deduplicated or aggregated) and wrote.

    All counts come from the stored layers rather than from job-reported metrics.
    """
    stages = ["silver", "gold", "staging", "mart"]
    rejection_rules = [
        (bronze, ~is_valid()),
        (silver, F.lit(False)),
        (gold, F.col("event_date") < start_date),
        (staging, ~is_revenue() | F.col("event_type").isNull()),
        (mart, F.lit(False)),
    ]

    def build_counts(stage: str | None, **metrics: Column) -> Column:
        names = ("rows_in", "rows_rejected", "rows_out")
        values = [metrics.get(name, F.lit(0)).alias(name) for name in names]
        return F.struct(F.lit(stage).cast("string").alias("stage"), *values)

    # Count each layer once and use it as both one stage's output and the next stage's input.
    stage_counts = []
    for (layer, is_rejected), producer, consumer in zip(
        rejection_rules, [None, *stages], [*stages, None], strict=True
    ):
        counts = layer.agg(
            F.count("*").alias("rows"), F.count_if(is_rejected).alias("rejected")
        )
        output_counts = build_counts(producer, rows_out=F.col("rows"))
        input_counts = build_counts(
            consumer, rows_in=F.col("rows"), rows_rejected=F.col("rejected")
        )
        stage_counts.append(
            counts.select(F.inline(F.array(output_counts, input_counts))).dropna(
                subset=["stage"]
            )
        )

    rows_in = F.sum("rows_in")
    rows_rejected = F.sum("rows_rejected")
    rows_out = F.sum("rows_out")
    return (
        reduce(DataFrame.unionByName, stage_counts)
        .groupBy("stage")
        .agg(
            rows_in.alias("rows_in"),
            rows_rejected.alias("rows_rejected"),
            (rows_in - rows_rejected - rows_out).alias("rows_collapsed"),
            rows_out.alias("rows_out"),
        )
    )


def compute_control_totals(
    events: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute control totals per group: row count, distinct event ids and total amount."""
    return events.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_ids"),
        F.sum("amount").alias("total_amount"),
        *extra_aggs,
    )


def compute_financial_totals(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accounting totals per group: row count, distinct users, and amount count and sum."""
    return events.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("total_amount"),
    )


def summarize_loaded_files(bronze: DataFrame) -> DataFrame:
    """Count total rows and rows with an event id per ingest run and source file."""
    return bronze.groupBy(*AUDIT_COLUMNS).agg(
        F.count("*").alias("row_count"), F.count("event_id").alias("rows_with_id")
    )
