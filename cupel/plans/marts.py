"""Analyst-facing datasets: the staging view over Gold and the revenue marts."""

from __future__ import annotations

from datetime import date

from cupel.events import START_DATE
from cupel.lakehouse import Lakehouse
from cupel.operators.layout import range_partition_and_sort
from cupel.operators.revenue import daily_revenue, user_daily_revenue
from cupel.operators.summary import SUMMARY_KEY, SUMMARY_METRICS
from cupel.plans.gold import AUDIT_TIMESTAMP_COLUMN
from cupel.plans.upstream import warn_if_missing
from cupel.sinks.table import Table


def build_staging_query(lake: Lakehouse, start_date: date = START_DATE) -> str:
    """Return SQL that selects Gold rows from ``start_date`` onward and renames the audit column."""
    return f"""
        SELECT {", ".join((*SUMMARY_KEY, *SUMMARY_METRICS))}, {AUDIT_TIMESTAMP_COLUMN} AS dbt_loaded_at
        FROM {lake.gold.sql_name()}
        WHERE event_date >= DATE '{start_date.isoformat()}'
    """


def create_staging_view(lake: Lakehouse, start_date: date = START_DATE) -> str:
    """Create or replace the non-materialized staging view over Gold and return its name."""
    return lake.create_view(
        "staging", lake.names.staging, build_staging_query(lake, start_date)
    )


def build_revenue_mart(lake: Lakehouse, start_date: date = START_DATE) -> int:
    """Recreate the staging view, rebuild the daily revenue mart from it and return the row count.

    The mart has at most three rows per day, so a full rebuild is cheap. Dates before
    ``start_date`` are also excluded from the rolling and month-to-date totals.
    """
    if warn_if_missing(lake.gold, "the revenue mart"):
        return 0
    with lake.revenue.writer() as writer:
        staging_df = lake.spark.table(create_staging_view(lake, start_date))
        return writer.replace(
            range_partition_and_sort(daily_revenue(staging_df), ["event_date"])
        )


def build_user_revenue_mart(lake: Lakehouse) -> Table:
    """Rebuild the revenue mart at user grain from Silver.

    Rows are sorted by date and then by user, so a high-volume date can span several files.
    """
    mart = lake.table("marts", f"{lake.names.revenue}_by_user")
    with mart.writer() as writer:
        writer.replace(
            range_partition_and_sort(
                user_daily_revenue(lake.silver.read()), ["event_date", "user_id"]
            )
        )
    return mart
