"""Process user erasure requests by physically deleting their events from all layers."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.events import START_DATE
from cupel.functions.columns import require_columns
from cupel.lakehouse import Lakehouse
from cupel.plans import gold, marts
from cupel.plans.silver import DEFAULT_RULES, SilverRules
from cupel.scratch import job_scratch, materialize, materialize_with_metrics
from cupel.sinks.files import as_stored
from cupel.sinks.writer import TableWriter

log = logging.getLogger(__name__)

# (layer, purpose) of each derived table that other jobs populate with copies of event rows.
_DERIVED_TABLES = [
    ("bronze", "clustered"),
    ("bronze", "migrated"),
    ("bronze", "sound"),
    ("silver", "history"),
    ("silver", "quarantine"),
    ("silver", "valid"),
]

# Broadcast threshold for an ID list, counting each ID's string size plus its hash table entry.
_BROADCAST_BYTES, _ENTRY_BYTES = 64 * 2**20, 64


class _MaterializedIds(NamedTuple):
    """A materialized column of distinct IDs and whether it has a broadcast hint."""

    rows: DataFrame
    is_broadcast: bool


def erase_users(
    lake: Lakehouse,
    requests_df: DataFrame,
    start_date: date = START_DATE,
    rules: SilverRules = DEFAULT_RULES,
) -> None:
    """Delete the rows for each requested ``user_id``, then refresh Gold and the revenue mart.

    All other versions of those events are also deleted, regardless of user, so that a rebuild
    cannot restore them. Only affected date partitions are rewritten. Bronze identifies the events
    to delete, so it is the last event table modified, making an interrupted erasure safe to retry.

    Raw files, stored reports and the user-level mart are not modified; delete or rebuild them.
    """
    require_columns(requests_df, ["user_id"])
    derived_tables = [
        table
        for table_spec in _DERIVED_TABLES
        if (table := lake.beside_events(*table_spec)).exists()
    ]
    with job_scratch(lake.spark), ExitStack() as locks:
        # Lock the tables in the same order as other jobs to avoid deadlocks.
        tables = lake.silver, *derived_tables, lake.bronze
        silver_writer, *derived_writers, bronze_writer = (
            locks.enter_context(table.writer()) for table in tables
        )
        user_ids = _materialize_distinct_ids(requests_df, "user_id")
        user_events_df = lake.bronze.read().join(user_ids.rows, "user_id", "left_semi")
        event_ids_df = materialize(
            user_events_df.select("event_id").dropna().distinct()
        )
        for writer in derived_writers:
            _delete_matching_rows(writer, user_ids, event_ids_df)
        if lake.silver.exists():
            _delete_matching_rows(silver_writer, user_ids, event_ids_df)
            rules.index_of(lake).catch_up()
        _delete_matching_rows(bronze_writer, user_ids, event_ids_df)
    gold.refresh(lake)
    marts.build_revenue_mart(lake, start_date)


def _delete_matching_rows(
    writer: TableWriter, user_ids: _MaterializedIds, events: DataFrame
) -> None:
    """Delete rows matching any of the user or event IDs by rewriting the affected partitions.

    The event IDs are too numerous to broadcast, but most target rows already match on user ID.
    The event IDs of the remaining rows are therefore scanned first, and only those matches are
    joined to full rows. If both ID lists can be broadcast, no full rows are shuffled. Larger lists
    are read directly from storage so that adaptive query execution can split a skewed join.
    """
    table = writer.table
    df, id_lists = table.read(), []
    affected_partitions: set[str | None] = set()
    if "user_id" in table.schema.names:
        affected_partitions |= table.partitions_of(
            df.join(user_ids.rows, "user_id", "left_semi")
        )
        df = df.join(user_ids.rows, "user_id", "left_anti")
        id_lists.append(user_ids)
    if "event_id" in table.schema.names:
        event_partitions_df = df.select(
            "event_id", table.partition_value.alias("partition")
        )
        matched_df = materialize(
            event_partitions_df.join(events, "event_id", "left_semi").distinct()
        )
        affected_partitions |= {
            value for (value,) in matched_df.select("partition").distinct().collect()
        }
        id_lists.append(_materialize_distinct_ids(matched_df, "event_id"))
    if affected_partitions:
        retained_df = table.read_partitions(affected_partitions)
        for ids in id_lists:
            retained_df = retained_df.join(ids.rows, ids.rows.columns, "left_anti")
        if all(ids.is_broadcast for ids in id_lists):
            writer = writer.arranged_by(as_stored)
        with writer.rewriting(table.schema) as stage:
            stage.partitions |= affected_partitions
            stage.add(retained_df)
    log.info(
        "erased rows from %d partitions of %s", len(affected_partitions), table.name
    )


def _materialize_distinct_ids(df: DataFrame, column: str) -> _MaterializedIds:
    estimated_bytes = F.zeroifnull(
        F.sum(F.octet_length(F.col(column).cast("string")) + _ENTRY_BYTES)
    )
    ids_df, metrics = materialize_with_metrics(
        df.select(column).dropna().distinct(), size=estimated_bytes
    )
    can_broadcast = metrics["size"] <= _BROADCAST_BYTES
    return _MaterializedIds(
        F.broadcast(ids_df) if can_broadcast else ids_df, can_broadcast
    )
