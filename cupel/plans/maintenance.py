"""Maintenance jobs: small-file compaction, clustering and schema migration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.errors import RowCountError
from cupel.events import EVENT_COLUMN_TYPES
from cupel.lakehouse import Lakehouse
from cupel.operators.enrich import cast_columns, with_date
from cupel.operators.layout import cluster_by_z_order
from cupel.session import clone_session
from cupel.sinks.table import Table
from cupel.sources.feed import GROUP_BYTES
from cupel.sources.text_files import read_lines


def compact_raw_files(
    landing_path: str, target: Table, group_bytes: int = GROUP_BYTES
) -> int:
    """Compact the non-blank lines of many small files into about one file per ``group_bytes``.

    Each line keeps its source file name, and the raw files are left in place. There is no
    shuffle: each task reads one file group and writes one file.
    """
    compaction_conf = {
        "spark.sql.files.maxPartitionBytes": group_bytes,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": 1,
    }
    with target.writer() as writer:
        lines_df = read_lines(
            clone_session(target.spark, compaction_conf), landing_path
        )
        return writer.replace(lines_df.withColumnRenamed("_source_file", "source_file"))


def get_clustered_bronze_table(lake: Lakehouse) -> Table:
    """Return the clustered copy of Bronze used for lookups. Bronze stays optimized for appends."""
    return lake.beside_events("bronze", "clustered")


def cluster_table(
    df: DataFrame, target: Table, columns: Sequence[str], files: int | None = None
) -> int:
    """Write ``df`` in Z-order so that a lookup on any of ``columns`` can skip most files."""
    with target.writer() as writer:
        return writer.replace(cluster_by_z_order(df, columns, files))


def migrate_text_table(
    legacy_df: DataFrame,
    target: Table,
    legacy_partition_col: str,
    column_types: Mapping[str, str] = EVENT_COLUMN_TYPES,
) -> int:
    """Migrate an all-string event table to a typed table partitioned by event date.

    All rows are copied, with ``failed_columns`` listing the columns that failed to cast.
    A rerun overwrites the target.

    Raises:
        RowCountError: if source and target row counts differ for any legacy partition.
    """
    with target.writer() as writer:
        rows_written = writer.replace(
            with_date(cast_columns(legacy_df, column_types, "failed_columns")), ["date"]
        )
    validate_row_counts(legacy_df, target.read(), legacy_partition_col)
    return rows_written


def validate_row_counts(
    source_df: DataFrame, target_df: DataFrame, group_col: str
) -> None:
    """Raise if the row counts differ for any value of ``group_col``, including null."""
    signed_df = source_df.select(group_col, F.lit(1).alias("sign")).union(
        target_df.select(group_col, F.lit(-1))
    )
    mismatches_df = (
        signed_df.groupBy(group_col)
        .agg(F.sum("sign").alias("lost"))
        .filter("lost != 0")
    )
    if mismatch := mismatches_df.first():
        raise RowCountError(
            f"the copy is off by {-mismatch.lost} rows for {group_col} {mismatch[0]!r}"
        )
