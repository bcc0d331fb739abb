"""Finance mart metrics, per revenue type or per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.events import REVENUE_TYPES
from cupel.functions.numbers import GRAND_TOTAL_TYPE, safe_divide
from cupel.operators.summary import SUMMARY_KEY, with_event_date


def is_revenue() -> Column:
    """Check whether ``event_type`` exactly matches a revenue type."""
    return F.col("event_type").isin(*REVENUE_TYPES)


def filter_payer_events(events_df: DataFrame) -> DataFrame:
    """Return the revenue events with a non-null ``user_id``."""
    return events_df.filter(is_revenue() & F.col("user_id").isNotNull())


def daily_revenue(summary_df: DataFrame) -> DataFrame:
    """Aggregate Gold rows to revenue per day and type, with rolling and month-to-date totals.

    Refunds keep their sign. Rows with duplicate keys are all included in the sums.
    """
    revenue = F.sum("total_amount")
    paying_users = F.sum("unique_users")
    daily_df = (
        summary_df.filter(is_revenue())
        .groupBy(*SUMMARY_KEY)
        .agg(
            revenue.alias("total_revenue"),
            paying_users.alias("paying_users"),
            F.sum("event_count").alias("transaction_count"),
            safe_divide(revenue, paying_users).alias("revenue_per_user"),
        )
    )
    return _with_running_revenue(daily_df, "event_type")


def user_daily_revenue(events_df: DataFrame) -> DataFrame:
    """Compute net revenue per user and day, with rolling, month-to-date and lifetime totals."""
    daily_df = (
        with_event_date(filter_payer_events(events_df))
        .groupBy("user_id", "event_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").cast(GRAND_TOTAL_TYPE).alias("total_revenue"),
        )
    )
    lifetime_revenue = F.sum("total_revenue").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    return _with_running_revenue(daily_df, "user_id").withColumn(
        "revenue_lifetime", lifetime_revenue
    )


def _with_running_revenue(daily_df: DataFrame, partition_col: str) -> DataFrame:
    """Add rolling and month-to-date totals; one row per key and day keeps the windows small.

    ``revenue_7d`` spans seven rows, so it covers more than a week if days are missing.
    """
    daily_window = Window.partitionBy(partition_col).orderBy("event_date")
    mtd_window = Window.partitionBy(
        partition_col, F.trunc("event_date", "month")
    ).orderBy("event_date")
    return daily_df.withColumns(
        {
            "revenue_7d": F.sum("total_revenue").over(
                daily_window.rowsBetween(-6, Window.currentRow)
            ),
            "revenue_mtd": F.sum("total_revenue").over(mtd_window),
        }
    )
