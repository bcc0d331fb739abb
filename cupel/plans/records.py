"""Auxiliary tables: per-run quality metrics, event version history and daily user sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from cupel.analytics.sketches import build_user_sketches
from cupel.events import LOAD_ID, REQUIRED_COLUMNS
from cupel.lakehouse import Lakehouse
from cupel.operators.history import build_version_history
from cupel.operators.validation import log_quality_metrics, compute_quality_metrics
from cupel.scratch import materialize, scratch_folder
from cupel.sinks.table import Table
from cupel.sources.tables import read_changed_partitions, read_new_loads


def append_quality_metrics(
    lake: Lakehouse, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> Table:
    """Append quality metrics for each ingest run not yet recorded, and log them as JSON."""
    metrics_table = lake.beside_events("silver", "quality")
    # Wait for Bronze's writer so that a multi-load run is not recorded while partially written.
    with metrics_table.writer() as writer, lake.bronze.at_rest(), scratch_folder(
        lake.spark
    ) as scratch_dir:
        backlog = read_new_loads(lake.bronze, metrics_table)
        if backlog is None:
            return metrics_table
        metrics_df = compute_quality_metrics(
            backlog.rows, lake.names.events, required_columns, per=["_ingested_at"]
        )
        load_id = f"runs-{metrics_table.progress.latest().number + 1:06d}"
        if metrics_table.exists():
            # Ignore rows a failed attempt wrote under this load ID; they will be overwritten.
            existing_df = metrics_table.read().filter(F.col(LOAD_ID) != load_id)
            metrics_df = metrics_df.join(existing_df, "_ingested_at", "left_anti")
        metrics_df = materialize(metrics_df, scratch_dir)
        writer.append(metrics_df, load_id, positions=backlog.positions)
        for metrics_row in metrics_df.toLocalIterator():
            log_quality_metrics(metrics_row)
    return metrics_table


def rebuild_version_history(lake: Lakehouse) -> Table:
    """Rebuild the full event version history table from Bronze."""
    history_table = lake.beside_events("silver", "history")
    with history_table.writer() as writer:
        writer.replace(build_version_history(lake.bronze.read()))
    return history_table


def refresh_user_sketches(lake: Lakehouse) -> Table:
    """Recompute user sketches per date and event type for the dates that changed in Silver."""
    sketches_table = lake.beside_events("gold", "user_sketches")
    with sketches_table.writer() as writer:
        if changes := read_changed_partitions(lake.silver, sketches_table):
            changes.store_by(writer, build_user_sketches(changes.rows), "event_date")
    return sketches_table
