"""Quarantine invalid input for inspection and replay the records that can be repaired."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.audits.raw_lines import with_rejection_reason
from cupel.events import EVENT_COLUMN_TYPES, LOAD_ID, REQUIRED_COLUMNS, UNPARSED_TIME
from cupel.functions.columns import concat_matching_names, require_columns
from cupel.functions.conversion import parse_data_types, parse_fallback_timestamps
from cupel.functions.periods import resolve_run_time
from cupel.lakehouse import Lakehouse
from cupel.operators.enrich import cast_columns, with_date
from cupel.operators.skew import join_lookup
from cupel.operators.validation import filter_invalid_rows, filter_valid_rows
from cupel.plans.silver import DEFAULT_RULES, SilverRules
from cupel.plans.withdrawals import is_withdrawn
from cupel.scratch import job_scratch, materialize
from cupel.sinks.evolution import conform_to_schema
from cupel.sinks.table import Table
from cupel.sources.json_lines import infer_fields, extract_record_columns
from cupel.sources.tables import read_full_table, read_new_loads


class SplitTables(NamedTuple):
    """The accepted and quarantine tables that a job splits its input into."""

    accepted: Table
    quarantine: Table


def split_raw_lines(lake: Lakehouse, lines_df: DataFrame) -> SplitTables:
    """Quarantine invalid JSON lines as is with a ``reason``, and write the rest as typed events."""
    tables = SplitTables(
        *(
            lake.beside_events("bronze", purpose)
            for purpose in ("sound", "faulty_lines")
        )
    )
    with job_scratch(lake.spark):
        classified_df = materialize(with_rejection_reason(lines_df))
        with tables.quarantine.writer() as writer:
            writer.replace(
                classified_df.filter(F.col("reason").isNotNull()).drop("record")
            )

        valid_df = classified_df.filter(F.col("reason").isNull())
        records_df = valid_df.select(
            "raw_line", "record", F.col("source_file").alias("_source_file")
        )
        fields = infer_fields(classified_df, as_text=EVENT_COLUMN_TYPES)
        events_df = extract_record_columns(
            records_df, fields, parse_data_types(EVENT_COLUMN_TYPES)
        )
        with tables.accepted.writer() as writer:
            writer.replace(with_date(events_df), ["date"])
    return tables


def quarantine_invalid_rows(
    lake: Lakehouse,
    required: Sequence[str] = REQUIRED_COLUMNS,
    *,
    from_start: bool = False,
) -> Table:
    """Append new Bronze rows that are missing a required field to the quarantine table.

    Processed loads are checkpointed, so reruns are idempotent. ``from_start`` rebuilds the table
    from all of Bronze, which allows a replay to be repeated after a Silver rebuild.
    """
    table = _get_quarantine_table(lake)
    with table.writer() as writer, lake.bronze.at_rest():
        if backlog := (
            read_full_table(lake.bronze)
            if from_start
            else read_new_loads(lake.bronze, table)
        ):
            backlog.store(writer, filter_invalid_rows(backlog.rows, required))
    return table


def split_invalid_rows(
    lake: Lakehouse, required: Sequence[str] = REQUIRED_COLUMNS
) -> SplitTables:
    """Quarantine new invalid Bronze rows and copy the new valid rows to a separate table."""
    valid_table = lake.beside_events("silver", "valid")
    with valid_table.writer() as writer, lake.bronze.at_rest():
        if backlog := read_new_loads(lake.bronze, valid_table):
            backlog.store(writer, filter_valid_rows(backlog.rows, required))
    return SplitTables(valid_table, quarantine_invalid_rows(lake, required))


def replay_quarantined_events(
    lake: Lakehouse, rules: SilverRules = DEFAULT_RULES, *, now: datetime | None = None
) -> DataFrame:
    """Move quarantined events with epoch or day-first timestamps into Silver.

    Events already in Silver are never overwritten; their rows stay quarantined with those that
    are still invalid. Repaired events are appended as new files, without reading or rewriting
    existing Silver files. Returns the inserted events, with the detected format in ``time_form``.
    """
    timestamps_by_format = parse_fallback_timestamps(F.col(UNPARSED_TIME))
    repaired_time = F.coalesce(*timestamps_by_format.values())
    matched_format = concat_matching_names(
        {
            name: timestamp.isNotNull()
            for name, timestamp in timestamps_by_format.items()
        }
    )
    is_repairable = repaired_time.isNotNull() & ~is_withdrawn(lake)

    quarantine = _get_quarantine_table(lake)
    with lake.silver.writer() as silver_writer, quarantine.writer() as quarantine_writer:
        quarantined_df = quarantine.read()
        require_columns(quarantined_df, [UNPARSED_TIME])
        repaired_df = quarantined_df.filter(is_repairable).withColumn(
            "event_time", repaired_time
        )
        typed_df = cast_columns(repaired_df.drop("missing_fields"), rules.types)
        index = rules.index_of(lake)
        existing_df = index.lookup(typed_df, typed_df.count())
        latest_df = rules.winners(typed_df, resolve_run_time(now))
        inserts_df = materialize(latest_df.join(existing_df, "event_id", "left_anti"))
        if rows_written := silver_writer.add_files(inserts_df):
            index.add(conform_to_schema(inserts_df, lake.silver.schema), rows_written)
            skipped_df = join_lookup(
                quarantined_df.filter(is_repairable),
                inserts_df,
                ["event_id"],
                "left_anti",
            )
            quarantine_writer.replace(
                quarantined_df.filter(~is_repairable).unionByName(skipped_df), [LOAD_ID]
            )
    return inserts_df.withColumn("time_form", matched_format)


def _get_quarantine_table(lake: Lakehouse) -> Table:
    return lake.beside_events("silver", "quarantine")
