"""Gold metrics: event counts, unique users and amounts by event type and day or longer period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.events import EVENT_COLUMNS
from cupel.functions.columns import require_columns
from cupel.functions.numbers import safe_divide
from cupel.functions.periods import get_reporting_periods

SUMMARY_KEY = ("event_date", "event_type")
SUMMARY_METRICS = (
    "event_count",
    "unique_users",
    "total_amount",
    "avg_amount",
    "last_event_at",
)


def with_event_date(events_df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_time``."""
    return events_df.withColumn("event_date", F.to_date("event_time"))


def aggregate_user_subtotals(
    events_df: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Aggregate the additive metrics per group and user, including the null user.

    Grouping by user spreads even a heavily skewed group across all tasks, and reduces even the
    most active user to at most one row per group.
    """
    return events_df.groupBy(*group_cols, "user_id").agg(
        F.count("event_id").alias("event_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("total_amount"),
        F.max("event_time").alias("last_event_at"),
    )


def roll_up_subtotals(subtotals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up user subtotals to a coarser grain."""
    return subtotals_df.groupBy(*group_cols, "user_id").agg(*_merged(subtotals_df))


def aggregate_group_totals(
    subtotals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute additive metrics and ``unique_users`` per group from one row per group and user."""
    unique_users = F.count("user_id").alias("unique_users")
    return subtotals_df.groupBy(*group_cols).agg(*_merged(subtotals_df), unique_users)


def finalize_summary(subtotals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the summary metrics per group from subtotals with one row per group and user."""
    return _select_summary_metrics(
        aggregate_group_totals(subtotals_df, group_cols), group_cols
    )


def roll_up_totals(totals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up ``aggregate_group_totals`` rows, whose users must be disjoint, to summary metrics."""
    unique_users = F.zeroifnull(F.sum("unique_users")).alias("unique_users")
    return _select_summary_metrics(
        totals_df.groupBy(*group_cols).agg(*_merged(totals_df), unique_users),
        group_cols,
    )


def daily_summary(events_df: DataFrame) -> DataFrame:
    """Summarize events by UTC date and exact event type; null types form their own group.

    Distinct user counts are exact. Sums and averages ignore null amounts and are null if all are.
    """
    require_columns(events_df, EVENT_COLUMNS)
    return finalize_summary(
        aggregate_user_subtotals(with_event_date(events_df), SUMMARY_KEY), SUMMARY_KEY
    )


def summary_rollup(events_df: DataFrame) -> DataFrame:
    """Compute the summary metrics by day, week, month and all time, per type and across types.

    Distinct user counts are not additive, so all eight groupings are computed per user first. A
    user's daily subtotals (at most one per Gold row) are shuffled once and only then exploded;
    grouping sets would shuffle eight copies of them.
    """
    group_cols = ["grain", "period_start", "all_types", "event_type"]
    exploded_df = (
        aggregate_user_subtotals(with_event_date(events_df), SUMMARY_KEY)
        .repartition("user_id")
        .select("*", F.inline(get_reporting_periods(F.col("event_date"))))
        .withColumn("all_types", F.explode(F.lit([False, True])))
        .withColumn("event_type", F.when(~F.col("all_types"), F.col("event_type")))
    )
    return finalize_summary(roll_up_subtotals(exploded_df, group_cols), group_cols)


def _select_summary_metrics(
    totals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    avg_amount = safe_divide(F.col("total_amount"), F.col("amount_count"))
    return totals_df.withColumn("avg_amount", avg_amount).select(
        *group_cols, *SUMMARY_METRICS
    )


def _merged(subtotals_df: DataFrame) -> list[Column]:
    total_type = subtotals_df.schema["total_amount"].dataType
    return [
        F.sum("event_count").alias("event_count"),
        F.sum("amount_count").alias("amount_count"),
        F.sum("total_amount").cast(total_type).alias("total_amount"),
        F.max("last_event_at").alias("last_event_at"),
    ]
