"""Silver-to-Gold jobs that maintain the daily summary.

Distinct counts and averages are not additive across batches, so each date is always recomputed
from all of its Silver events. Unless noted otherwise, each job returns the number of summary rows
written.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.periods import resolve_run_time
from cupel.lakehouse import Lakehouse
from cupel.operators.changes import classify_changes
from cupel.operators.enrich import with_audit_timestamp
from cupel.operators.summary import SUMMARY_KEY, SUMMARY_METRICS, daily_summary
from cupel.plans.upstream import warn_if_missing
from cupel.scratch import materialize
from cupel.sinks.upsert import upsert
from cupel.sources.tables import between, read_changed_partitions, read_full_table

PARTITION_BY = ("event_date",)
AUDIT_TIMESTAMP_COLUMN = "_gold_aggregated_at"


def aggregate(lake: Lakehouse, *, now: datetime | None = None) -> int:
    """Aggregate all of Silver and upsert into Gold, creating it if needed. No rows are deleted."""
    if warn_if_missing(lake.silver, "the Gold job"):
        return 0
    with lake.gold.writer() as writer:
        silver = read_full_table(lake.silver)
        if not lake.gold.exists():
            return writer.replace(
                _build_gold_summary(silver.rows, now), PARTITION_BY, silver.positions
            )
        # Don't advance the checkpoint: an upsert leaves now-empty groups for ``refresh`` to delete.
        return upsert(writer, _build_gold_summary(silver.rows, now), SUMMARY_KEY)


def refresh(lake: Lakehouse, *, now: datetime | None = None) -> int:
    """Recompute only the dates that changed in Silver, deleting groups with no remaining events."""
    if warn_if_missing(lake.silver, "the Gold refresh"):
        return 0
    with lake.gold.writer() as writer:
        changes = read_changed_partitions(lake.silver, lake.gold)
        if changes is None:
            return 0
        return changes.store_by(
            writer, _build_gold_summary(changes.rows, now), "event_date"
        )


def backfill(
    lake: Lakehouse, start_date: date, end_date: date, *, now: datetime | None = None
) -> int:
    """Overwrite only the partitions from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the range from {start_date} to {end_date} has no dates")
    if warn_if_missing(lake.silver, "the Gold backfill"):
        return 0
    num_days = (end_date - start_date).days + 1
    start_time = datetime.combine(start_date, time.min)
    with lake.gold.writer() as writer:
        events = between(
            lake.silver.read(), start_time, start_time + timedelta(num_days)
        )
        dates = [str(start_date + timedelta(offset)) for offset in range(num_days)]
        return writer.replace_partitions(
            _build_gold_summary(events, now), "event_date", dates
        )


def rebuild(lake: Lakehouse, *, now: datetime | None = None) -> int:
    """Overwrite Gold with a summary recomputed from all of Silver."""
    if warn_if_missing(lake.silver, "the Gold rebuild"):
        return 0
    with lake.gold.writer() as writer:
        silver = read_full_table(lake.silver)
        return writer.replace(
            _build_gold_summary(silver.rows, now), PARTITION_BY, silver.positions
        )


def upsert_changed(
    lake: Lakehouse, events: DataFrame | None = None, *, now: datetime | None = None
) -> DataFrame | None:
    """Upsert only new or changed summary rows into Gold.

    Unchanged rows keep their audit timestamp, and unchanged partitions are not rewritten.
    ``events`` defaults to Silver. Returns the ``change_type`` for every key, or ``None`` if
    ``events`` is omitted and Silver does not exist yet.
    """
    if events is None and warn_if_missing(lake.silver, "the Gold job"):
        return None
    summary_df = daily_summary(lake.silver.read() if events is None else events)
    with lake.gold.writer() as writer:
        existing_df = lake.gold.read() if lake.gold.exists() else summary_df.limit(0)
        classified_df = materialize(
            classify_changes(summary_df, existing_df, SUMMARY_KEY, SUMMARY_METRICS)
        )
        changed_df = classified_df.filter(
            F.col("change_type").isin("insert", "update")
        ).drop("change_type")
        upsert(
            writer,
            with_audit_timestamp(
                changed_df, AUDIT_TIMESTAMP_COLUMN, resolve_run_time(now)
            ),
            SUMMARY_KEY,
            PARTITION_BY,
        )
    return classified_df.select(*SUMMARY_KEY, "change_type")


def _build_gold_summary(events: DataFrame, now: datetime | None) -> DataFrame:
    return with_audit_timestamp(
        daily_summary(events), AUDIT_TIMESTAMP_COLUMN, resolve_run_time(now)
    )
