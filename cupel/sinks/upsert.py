"""Keyed upserts and deletes that rewrite only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.errors import DuplicateKeyError
from cupel.functions.columns import quoted, require_columns, build_join_condition
from cupel.sinks.evolution import conform_to_schema
from cupel.sinks.table import Table
from cupel.sinks.writer import Positions, StagedWrite, TableWriter

log = logging.getLogger(__name__)


def upsert(
    writer: TableWriter,
    source_df: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    positions: Positions | None = None,
) -> int:
    """Upsert the source rows, replacing all target rows with the same key (null-safe match).

    If the table does not exist, it is created with ``partition_by``. Returns the source row count.

    Raises:
        DuplicateKeyError: if the source has duplicate keys. The table is unchanged.
        IncompatibleSchemaError: if a target column cannot hold the source's values. The table is
            unchanged.
    """
    require_columns(source_df, keys)
    table = writer.table
    with writer.rewriting(source_df.schema, partition_by, positions) as stage:
        source_df = stage.add(conform_to_schema(source_df, stage.schema))
        source_count = stage.row_count
        _validate_unique_keys(source_df, keys)
        if table.exists():
            if not set(table.partition_by) <= set(keys):
                stage.partitions |= find_partitions_with_keys(table, source_df, keys)
            _stage_retained_rows(table, stage, source_df, keys)
    log.info(
        "upserted %d source rows into %s on %s",
        source_count,
        table.name,
        ", ".join(keys),
    )
    return source_count


def delete_and_insert(
    writer: TableWriter,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    keys: Sequence[str],
) -> None:
    """Apply deletes and inserts in a single write.

    ``deletes_df`` must contain the key and the partition column of each row to delete.
    """
    with writer.rewriting(inserts_df.schema) as stage:
        stage.add(conform_to_schema(inserts_df, stage.schema))
        stage.partitions |= writer.table.partitions_of(deletes_df)
        _stage_retained_rows(writer.table, stage, deletes_df, keys)


def find_partitions_with_keys(
    table: Table,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    repeats_keys: bool = False,
) -> set[str | None]:
    """Return the partitions that may contain a key from ``lookup_df``.

    Unless the partition column is part of the key, all partitions must be scanned. The scan reads
    only the key columns and shuffles only their hashes; a hash collision just adds a partition.
    Set ``repeats_keys`` if the table has duplicate keys, to deduplicate hot keys before the join.
    """
    if not table.partition_by:
        return {None}
    if table.partition_by[0] in keys:
        return table.partitions_of(lookup_df)
    key_hash = F.xxhash64(*map(quoted, keys)).alias("_digest")
    target_df = table.read().select(key_hash, quoted(table.partition_by[0]))
    if repeats_keys:
        target_df = target_df.distinct()
    return table.partitions_of(
        target_df.join(lookup_df.select(key_hash), "_digest", "left_semi")
    )


def _stage_retained_rows(
    table: Table, stage: StagedWrite, deletes_df: DataFrame, keys: Sequence[str]
) -> None:
    """Stage the existing rows of the affected partitions whose key is not in ``deletes_df``."""
    if stage.partitions:
        target_df = table.read_partitions(stage.partitions).alias("stored")
        deletes_df = deletes_df.select(*map(quoted, keys)).alias("leaving")
        retained_df = target_df.join(
            deletes_df, build_join_condition("stored", "leaving", keys), "left_anti"
        )
        stage.add(conform_to_schema(retained_df, stage.schema))


def _validate_unique_keys(source_df: DataFrame, keys: Sequence[str]) -> None:
    key_counts_df = source_df.groupBy(*map(quoted, keys)).agg(
        F.count("*").alias("copies")
    )
    if duplicate := key_counts_df.filter("copies > 1").first():
        raise DuplicateKeyError(
            f"the source repeats keys, such as {duplicate.asDict()}"
        )
