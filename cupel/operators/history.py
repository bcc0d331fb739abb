"""Point-in-time views of Silver and Gold, recomputed from the append-only deliveries in Bronze.

Windows are partitioned by event, but only after deduplicating to one delivery per period. An
event id that is redelivered repeatedly adds at most one row per cutoff, day or ingestion run.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.events import DELIVERY_COLUMNS, DELIVERY_ORDER, EVENT_VALUE_COLUMNS
from cupel.functions.columns import pack_columns
from cupel.functions.numbers import TOTAL_TYPE, zero_if_null
from cupel.functions.periods import to_utc, instant
from cupel.operators.dedup import get_latest_valid_events, get_latest_per_key
from cupel.operators.revenue import is_revenue
from cupel.operators.summary import (
    SUMMARY_KEY,
    roll_up_totals,
    aggregate_group_totals,
    aggregate_user_subtotals,
    with_event_date,
)
from cupel.operators.validation import filter_valid_rows


def events_as_of(deliveries_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Rebuild Silver from the deliveries ingested at or before ``cutoff``."""
    return get_latest_valid_events(deliveries_df.filter(_is_ingested_as_of(cutoff)))


def summaries_as_of(deliveries_df: DataFrame, cutoffs: Iterable[datetime]) -> DataFrame:
    """Compute the full daily summary as of each cutoff in a single scan of the deliveries.

    Each event version is valid for an interval of consecutive cutoffs. Where a user's intervals
    overlap within a group, each counts the user only after the earlier ones end. This makes
    distinct user counts additive, so only cross-user totals are exploded to one row per cutoff.
    """
    sorted_cutoffs = sorted({to_utc(cutoff) for cutoff in cutoffs})
    if not sorted_cutoffs:
        raise ValueError("at least one cutoff is needed")
    cutoff_array = F.array(*map(instant, sorted_cutoffs))
    first_cutoff_index = F.coalesce(
        *[
            F.when(_is_ingested_as_of(cutoff), i)
            for i, cutoff in enumerate(sorted_cutoffs)
        ]
    )
    versions_df = _build_version_intervals(
        deliveries_df.filter(_is_ingested_as_of(sorted_cutoffs[-1])), first_cutoff_index
    )
    versions_df = with_event_date(versions_df).fillna({"until": len(sorted_cutoffs)})
    interval_keys = [*SUMMARY_KEY, "since", "until"]
    user_window = Window.partitionBy(*SUMMARY_KEY, "user_id").orderBy("since", "until")
    counted_until = F.max("until").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = aggregate_user_subtotals(versions_df, interval_keys).withColumn(
        "new_from", F.greatest("since", counted_until)
    )
    new_users = F.when(
        F.col("cutoff") >= F.col("new_from"), F.col("unique_users")
    ).otherwise(0)
    per_cutoff_df = (
        aggregate_group_totals(intervals_df, [*interval_keys, "new_from"])
        .withColumn("cutoff", F.explode(F.sequence("since", F.col("until") - 1)))
        .withColumns(
            {"as_of": F.get(cutoff_array, "cutoff"), "unique_users": new_users}
        )
    )
    return roll_up_totals(per_cutoff_df, ["as_of", *SUMMARY_KEY])


def build_change_feed(
    deliveries_df: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the net changes to Silver between two ingestion times, with before and after images.

    Events that were only redelivered, or changed and then reverted, are omitted.
    """
    if to_utc(since) > to_utc(until):
        raise ValueError("a change feed cannot end before it starts")
    delivery = pack_columns(DELIVERY_ORDER)
    states_df = (
        filter_valid_rows(deliveries_df)
        .filter(_is_ingested_as_of(until))
        .groupBy("event_id")
        .agg(
            F.max(F.when(_is_ingested_as_of(since), delivery)).alias("old"),
            F.max(delivery).alias("new"),
        )
    )

    def get_value_columns(state: str) -> list[str]:
        return [f"{state}.{name}" for name in EVENT_VALUE_COLUMNS]

    def build_row_image(change_type: str, state: str) -> Column:
        return F.struct(
            F.lit(change_type).alias("change_type"),
            *get_value_columns(state),
            f"{state}._ingested_at",
        )

    row_images = F.when(
        F.col("old").isNull(), F.array(build_row_image("insert", "new"))
    ).when(
        F.struct(*get_value_columns("old")) != F.struct(*get_value_columns("new")),
        F.array(
            build_row_image("update_before", "old"),
            build_row_image("update_after", "new"),
        ),
    )
    return states_df.select("event_id", F.inline(row_images))


def build_version_history(deliveries_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each event, with validity intervals in ingestion time."""
    valid_df = filter_valid_rows(deliveries_df).select(*DELIVERY_COLUMNS)
    latest_per_run_df = get_latest_per_key(
        valid_df, ["event_id", "_ingested_at"], DELIVERY_ORDER
    )
    event_window = Window.partitionBy("event_id").orderBy("_ingested_at")
    values = pack_columns(EVENT_VALUE_COLUMNS)
    valid_to = F.lead("_ingested_at").over(event_window)
    return (
        latest_per_run_df.withColumn(
            "is_repeat", F.lag(values).over(event_window).eqNullSafe(values)
        )
        .filter(~F.col("is_repeat"))
        .select(
            "event_id",
            F.row_number().over(event_window).alias("version_no"),
            *EVENT_VALUE_COLUMNS,
            F.col("_ingested_at").alias("valid_from"),
            valid_to.alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def compute_revenue_restatements(deliveries_df: DataFrame) -> DataFrame:
    """Compare each day's revenue as of its end-of-day midnight with its current value."""
    # A run at exactly midnight counts towards the day that just ended.
    reporting_date = F.to_date(F.col("_ingested_at") - F.expr("INTERVAL 1 MICROSECOND"))
    event_date = F.col("event_date")
    is_current = F.col("until").isNull()
    is_reported = (F.col("since") <= event_date) & (
        is_current | (event_date < F.col("until"))
    )

    def sum_revenue(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("amount"))))

    return (
        with_event_date(_build_version_intervals(deliveries_df, reporting_date))
        .filter(is_revenue() & (is_reported | is_current))
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count_if(is_reported).alias("reported_count"),
            F.count_if(is_current).alias("current_count"),
            sum_revenue(is_reported).alias("reported_revenue"),
            sum_revenue(is_current).alias("current_revenue"),
            (sum_revenue(is_current) - sum_revenue(is_reported))
            .cast(TOTAL_TYPE)
            .alias("revenue_change"),
        )
    )


def _is_ingested_as_of(cutoff: datetime) -> Column:
    return F.col("_ingested_at") <= instant(cutoff)


def _build_version_intervals(deliveries_df: DataFrame, period: Column) -> DataFrame:
    """Return each event's latest valid delivery per period, with its ``[since, until)`` interval.

    ``period`` must be non-decreasing in ingestion time.
    """
    valid_df = filter_valid_rows(deliveries_df).select(
        *DELIVERY_COLUMNS, period.alias("since")
    )
    next_period = F.lead("since").over(Window.partitionBy("event_id").orderBy("since"))
    latest_df = get_latest_per_key(valid_df, ["event_id", "since"], DELIVERY_ORDER)
    return latest_df.withColumn("until", next_period)
