"""Revenue over four-hour windows sliding every 30 minutes, from a stream of Silver events.

Streaming aggregations do not support exact distinct counts. Instead, each micro-batch is
pre-aggregated by 30-minute slot, event type and user, and appended to a subtotals table. The
windows overlapping the affected dates are then recomputed from that table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.events import LOAD_ID
from cupel.functions.numbers import TOTAL_TYPE, zero_if_null
from cupel.lakehouse import Lakehouse
from cupel.operators.enrich import with_date
from cupel.operators.revenue import is_revenue
from cupel.operators.running import count_rolling_distinct
from cupel.sinks.table import Table
from cupel.sinks.writer import TableWriter
from cupel.sources.tables import read_changed_partitions
from cupel.streaming.batches import start_foreach_batch

SLOT_SECONDS = 30 * 60
SLOTS_PER_WINDOW = 8

# Compaction interval in micro-batches. Each batch adds a directory to every date it writes to.
BATCHES_PER_FOLD = 50


def get_intraday_table(lake: Lakehouse) -> Table:
    """Return the output table of ``report_intraday_revenue``, partitioned by window start date."""
    return lake.table("marts", f"{lake.names.revenue}_intraday")


def report_intraday_revenue(
    lake: Lakehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that refreshes the intraday table after each micro-batch of events."""
    subtotals_table = lake.beside_events("gold", "revenue_slots")

    def append_subtotals(
        writer: TableWriter, batch_df: DataFrame, batch_number: int
    ) -> None:
        writer.append(
            aggregate_slot_subtotals(batch_df),
            f"stream-{batch_number:06d}",
            ["date"],
            {"stream": batch_number},
        )
        if batch_number % BATCHES_PER_FOLD == 0:
            _compact_loads(writer)

    def refresh_report() -> None:
        _refresh_windows(subtotals_table, get_intraday_table(lake))

    payments_df = events.filter(is_revenue()).select(
        "event_time", "event_type", "user_id", "amount"
    )
    return start_foreach_batch(
        payments_df,
        subtotals_table,
        "stream",
        append_subtotals,
        then=refresh_report,
        every=every,
    )


def aggregate_slot_subtotals(events: DataFrame) -> DataFrame:
    """Aggregate transactions and revenue by type, user and ``slot`` (half hours since epoch)."""
    slot = F.floor(F.unix_seconds("event_time") / SLOT_SECONDS)
    return (
        with_date(events)
        .groupBy("date", slot.alias("slot"), "event_type", "user_id")
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("revenue"))
    )


def aggregate_sliding_windows(subtotals_df: DataFrame) -> DataFrame:
    """Compute metrics for each non-empty window. Windows are keyed internally by their last slot."""
    keys = ["event_type", "slot"]
    sums = F.sum("transactions").alias("transactions"), F.sum("revenue").alias(
        "revenue"
    )
    window_end_slots = F.sequence("slot", F.col("slot") + SLOTS_PER_WINDOW - 1)
    slot_totals_df = subtotals_df.groupBy(*keys).agg(*sums)
    totals_df = (
        slot_totals_df.withColumn("slot", F.explode(window_end_slots))
        .groupBy(*keys)
        .agg(*sums)
    )
    window_sizes = {"payers": SLOTS_PER_WINDOW}
    payers_df = count_rolling_distinct(
        subtotals_df, ["event_type"], "slot", "user_id", window_sizes
    )
    end_seconds = (F.col("slot") + 1) * SLOT_SECONDS
    return totals_df.join(payers_df, keys, "left").select(
        F.timestamp_seconds(end_seconds - SLOTS_PER_WINDOW * SLOT_SECONDS).alias(
            "window_start"
        ),
        F.timestamp_seconds(end_seconds).alias("window_end"),
        "event_type",
        F.col("transactions").alias("transaction_count"),
        zero_if_null("payers").alias("paying_users"),
        F.col("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
    )


def _refresh_windows(subtotals_table: Table, report_table: Table) -> None:
    with report_table.writer() as writer:
        backlog = read_changed_partitions(subtotals_table, report_table)
        if backlog is None:
            return
        # Windows span midnight, so also recompute the previous day and read the next day as input.
        windows_df = aggregate_sliding_windows(
            subtotals_table.read_partitions(_shift_dates(backlog.partitions, -1, 0, 1))
        )
        dated_df = windows_df.withColumn("window_date", F.to_date("window_start"))
        affected_df = dated_df.filter(
            F.col("window_date").isin(_shift_dates(backlog.partitions, -1, 0))
        )
        writer.replace_partitions(
            affected_df, "window_date", positions=backlog.positions
        )


def _shift_dates(days: Iterable[str], *offsets: int) -> list[str]:
    return sorted(
        {str(date.fromisoformat(day) + timedelta(n)) for day in days for n in offsets}
    )


def _compact_loads(writer: TableWriter) -> None:
    table = writer.table
    if dates := table.partitions_of(table.read().filter(F.col(LOAD_ID) != "folded")):
        with writer.rewriting(table.schema) as stage:
            stage.add(table.read_partitions(dates).withColumn(LOAD_ID, F.lit("folded")))
