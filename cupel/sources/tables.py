"""Incremental and partition-pruned table reads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.events import COMPACTED_LOAD_ID, LOAD_ID
from cupel.functions.periods import to_utc, instant
from cupel.session import configure
from cupel.sinks.table import Table
from cupel.sinks.writer import TableWriter


@dataclass(frozen=True)
class Backlog:
    """Changes to an upstream table since a stage last read it.

    Attributes:
        rows: the rows to process.
        positions: the upstream offsets that the stage commits with its write to mark the rows
            as consumed.
        partitions: the changed partitions that ``rows`` contains in full, or ``None`` if the
            read is not partition-based.
        follows: the previously consumed offset, if ``rows`` contains only new loads.
    """

    rows: DataFrame
    positions: dict[str, int]
    partitions: list[str | None] | None = None
    follows: int | None = None

    def store(self, writer: TableWriter, output_df: DataFrame) -> int:
        """Append a stage's output after an incremental read, or overwrite after a full read.

        The load ID is derived from the starting offset, so it is stable across retries.
        """
        if self.follows is not None:
            return writer.append(
                output_df, f"after-{self.follows:06d}", positions=self.positions
            )
        full_load_df = output_df.withColumn(LOAD_ID, F.lit("whole"))
        return writer.replace(full_load_df, [LOAD_ID], self.positions)

    def store_by(
        self, writer: TableWriter, output_df: DataFrame, partition_column: str
    ) -> int:
        """Overwrite the target partitions that correspond to the changed upstream partitions."""
        return writer.replace_partitions(
            output_df, partition_column, self.partitions or (), self.positions
        )


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table that was exported to ``<folder>/<name>.parquet``."""
    return configure(spark).read.parquet(export_path(folder, name))


def export_path(folder: str, name: str) -> str:
    """Return the path of an exported table within ``folder``."""
    return f"{folder}/{name}.parquet"


def read_full_table(upstream: Table) -> Backlog:
    """Read the full table, capturing its offset first so a concurrent write is never skipped."""
    positions = {upstream.name: upstream.progress.latest().number}
    return Backlog(upstream.read(), positions)


def read_new_loads(upstream: Table, consumer: Table) -> Backlog | None:
    """Return the loads appended to ``upstream`` since ``consumer`` last read it, or ``None``.

    Falls back to a full read if the table is externally managed, has since been overwritten, or
    has compacted loads that the consumer had not read.
    """
    position = consumer.position(upstream.name)
    writes = upstream.progress.after(position)
    is_external = not upstream.progress.latest().number
    if (
        is_external
        or any(w.whole_table for w in writes)
        or position < upstream.position(COMPACTED_LOAD_ID)
    ):
        return read_full_table(upstream)
    load_ids = [write.load_id for write in writes if write.load_id]
    if not load_ids:
        return None
    new_df = upstream.read().filter(F.col(LOAD_ID).isin(load_ids))
    return Backlog(new_df, {upstream.name: writes[-1].number}, follows=position)


def read_changed_partitions(upstream: Table, consumer: Table) -> Backlog | None:
    """Return the partitions of ``upstream`` changed since ``consumer`` last read it, or ``None``.

    Includes partitions that are now empty. After a full overwrite, every partition that the
    table has ever had counts as changed.
    """
    if not upstream.partition_by:
        return read_full_table(upstream)
    writes = upstream.progress.after(consumer.position(upstream.name))
    if not writes:
        return None
    if any(write.whole_table for write in writes):
        writes = upstream.progress.after(0)
    partitions = list({value for write in writes for value in write.partitions})
    return Backlog(
        upstream.read_partitions(partitions),
        {upstream.name: writes[-1].number},
        partitions,
    )


def between(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter events to the half-open time range ``[start, end)``.

    Spark prunes partitions only by the partition column, so a matching ``date`` predicate is added.
    """
    start, end = to_utc(start), to_utc(end)
    in_range = (F.col("event_time") >= instant(start)) & (
        F.col("event_time") < instant(end)
    )
    if "date" in events.columns:
        inclusive_end = end - timedelta(microseconds=1)
        in_range &= F.col("date").between(start.date(), inclusive_end.date())
    return events.filter(in_range)
