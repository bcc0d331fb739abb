"""Ingest raw files into Bronze, keeping all records and fields and adding audit columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.events import COMPACTED_LOAD_ID, LOAD_ID
from cupel.functions.columns import any_of
from cupel.functions.periods import resolve_run_time
from cupel.lakehouse import Lakehouse
from cupel.operators.enrich import to_bronze
from cupel.operators.layout import z_ordered_partitions
from cupel.scratch import job_scratch
from cupel.session import clone_session
from cupel.sinks.evolution import cast_conflicts_to_text
from cupel.sinks.writer import TableWriter
from cupel.sources.feed import Feed
from cupel.sources.new_files import process_new_files
from cupel.sources.raw_files import read_feed

log = logging.getLogger(__name__)


def ingest(
    lake: Lakehouse, feed: Feed, *, replace: bool = False, now: datetime | None = None
) -> int:
    """Append the feed's unprocessed files to Bronze and return the number of rows written.

    The files form a single load with one schema, so a rejected run leaves the table unchanged.
    A failed run can be retried without losing or duplicating rows. Concurrent runs are
    serialized, and a run with no new files is a no-op. With ``replace``, the new files
    overwrite the table's data, schema and partitioning instead.
    """
    table, row_counts = lake.bronze, []
    with table.writer() as writer:
        # Take the timestamp under the lock so that ingest times follow load order.
        ingested_at = resolve_run_time(now)

        def process_load(
            file_batches: Iterable[Sequence[str]], load_number: int
        ) -> None:
            if load_number > table.position(feed.name):
                row_counts.append(
                    _load_files(
                        writer, feed, file_batches, load_number, ingested_at, replace
                    )
                )

        process_new_files(
            lake.spark,
            feed.landing,
            f"{table.state_path}/position-{feed.name}",
            process_load,
        )
    log.info(
        "ingested %d rows of feed %s into %s", sum(row_counts), feed.name, table.name
    )
    return sum(row_counts)


def load_export(lake: Lakehouse, feed: Feed, *, now: datetime | None = None) -> int:
    """Overwrite Bronze with a full export (file or directory) without advancing the checkpoint."""
    with lake.bronze.writer() as writer:
        load_number = lake.bronze.position(feed.name)
        return _load_files(
            writer, feed, None, load_number, resolve_run_time(now), replace=True
        )


def store_load(
    writer: TableWriter,
    df: DataFrame,
    source: str,
    load_number: int,
    replace: bool = False,
) -> int:
    """Write one load from ``source`` to Bronze, partitioned by date if it has ``event_time``."""
    partition_cols = ["date"] if "event_time" in df.columns else []
    load_id = _load_id(source, load_number)
    positions = {source: load_number}
    if not replace:
        return writer.append(df, load_id, partition_cols, positions)
    if not partition_cols:
        return writer.replace(df, positions=positions)
    return writer.replace(
        df.withColumn(LOAD_ID, F.lit(load_id)), ["date", LOAD_ID], positions
    )


def fold_loads(lake: Lakehouse, min_loads: int = 100, feed: Feed | None = None) -> int:
    """Compact date partitions with at least ``min_loads`` loads and return the partition count.

    Late-arriving events add a small file to a date partition on every run. Only loads that Silver
    has processed are compacted, because it finds pending loads by load ID. Audit columns are
    preserved, and rows are clustered according to ``feed``.
    """
    table = lake.bronze
    with lake.silver.at_rest(), table.writer() as writer:
        silver_position = lake.silver.position(table.name)
        if not silver_position:
            return 0
        # Load numbers are zero-padded, so a source's processed loads form a lexicographic ID range.
        source_positions = table.progress.numbered(silver_position).positions.items()
        load_id_ranges = [
            (_load_id(source, 0), _load_id(source, last_load))
            for source, last_load in source_positions
        ]
        is_processed = any_of(
            F.col(LOAD_ID).between(*bounds) for bounds in load_id_ranges
        )
        loads_df = table.read().filter(is_processed).select("date", LOAD_ID).distinct()
        fragmented_dates_df = (
            loads_df.groupBy("date").count().filter(F.col("count") >= min_loads)
        )
        if dates := table.partitions_of(fragmented_dates_df):
            compacted_load_id = F.regexp_replace(LOAD_ID, r"\d+$", "folded")
            new_load_id = F.when(is_processed, compacted_load_id).otherwise(
                F.col(LOAD_ID)
            )
            compaction_writer = _configure_clustering(writer, feed)
            with compaction_writer.rewriting(
                table.schema, positions={COMPACTED_LOAD_ID: silver_position}
            ) as stage:
                stage.add(table.read_partitions(dates).withColumn(LOAD_ID, new_load_id))
    return len(dates)


def _configure_clustering(writer: TableWriter, feed: Feed | None) -> TableWriter:
    """Return a writer that applies the feed's clustering settings, if any."""
    if not (feed and feed.cluster_by):
        return writer
    layout = {"columns": feed.cluster_by, "rows_per_file": feed.rows_per_file}
    return writer.arranged_by(partial(z_ordered_partitions, **layout))


def _load_id(source: str, load_number: int) -> str:
    return f"{source}-{load_number:09d}"


def _load_files(
    writer: TableWriter,
    feed: Feed,
    file_batches: Iterable[Sequence[str]] | None,
    load_number: int,
    ingested_at: datetime,
    replace: bool,
) -> int:
    table = writer.table
    existing_schema = None if replace else table.schema
    read_session = clone_session(
        table.spark, {"spark.sql.files.maxPartitionBytes": feed.group_bytes}
    )
    with job_scratch(table.spark):
        bronze_df = to_bronze(
            read_feed(read_session, feed, file_batches, existing_schema), ingested_at
        )
        if existing_schema and feed.tolerant:
            bronze_df = cast_conflicts_to_text(bronze_df, existing_schema)
        return store_load(
            _configure_clustering(writer, feed),
            bronze_df,
            feed.name,
            load_number,
            replace,
        )
