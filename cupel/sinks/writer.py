"""Table overwrite, append and rewrite operations that can be retried after a failure."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import TYPE_CHECKING
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import IncompatibleSchemaError
from cupel.events import LOAD_ID
from cupel.session import clone_session
from cupel.sinks.catalog import drop_partition
from cupel.sinks.evolution import conform_to_schema, widen_type
from cupel.sinks.files import clustered, write_files
from cupel.sinks.lock import Lease
from cupel.sinks.progress import WriteRecord

if TYPE_CHECKING:
    from cupel.sinks.table import Table

log = logging.getLogger(__name__)

Positions = Mapping[str, int]

# Distributes rows across write tasks, given the table's partition columns.
LayoutStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]

# Only this library reads staged files, so their compression codec can differ from the table's.
_STAGED_CODEC = "zstd"


class StagedWrite:
    """Replacement data for a set of partitions, staged before the table is modified.

    Attributes:
        write: the pending write.
        schema: the table schema after the write. Staged rows may have extra columns.
        partitions: the partitions to overwrite. Those of staged rows are added automatically;
            the caller must add partitions that have only deletes.
        row_count: the number of staged rows.
        afterwards: a post-commit callback, invoked while the staged files are still readable.
    """

    def __init__(self, write: WriteRecord) -> None:
        self.write = write
        self.schema = write.columns
        self.partitions: set[str | None] = set()
        self.row_count = 0
        self.afterwards: Callable[[], object] = lambda: None

    def add(
        self, df: DataFrame, leaving: str | None = None, apart_by: str | None = None
    ) -> DataFrame:
        """Stage ``df`` and read it back, so that it can be reused without recomputation.

        The optional column ``leaving`` holds a row's previous partition, which is then overwritten
        too. Rows with different values of ``apart_by`` are written to separate files.
        """
        path = f"{self.write.staged_at}/{uuid4().hex}"
        partition_cols = self.write.partition_by
        tracked_cols = [*partition_cols, leaving] if leaving else partition_cols
        folder_cols = [apart_by] if apart_by else []
        result = write_files(
            df, path, tracked_cols, folders=folder_cols, compression=_STAGED_CODEC
        )
        self.partitions |= result.leading_values
        if leaving:
            self.partitions |= {values[-1] for values in result.partitions} - {None}
        self.row_count += result.rows
        return df.sparkSession.read.schema(df.schema).parquet(path)


class TableWriter:
    """Write operations for a table. Obtain an instance from ``Table.writer``.

    Plain Parquet has no transactions, so a write that could lose unrecoverable rows stages all its
    output before copying it into the table. If staging fails, the table is unchanged; if the copy
    fails, the next job to use the table retries it. A query that is already running may see a mix
    of old and new partitions.

    The ``positions`` of a write are the read positions of its sources. They are committed only
    after the data is written. A writer checks its lease before modifying the table and before
    committing, and fails if the lease has expired.
    """

    def __init__(
        self, table: Table, lease: Lease, layout: LayoutStrategy = clustered
    ) -> None:
        self.table = table
        self._claim, self._arrange = lease, layout

    def arranged_by(self, layout: LayoutStrategy) -> TableWriter:
        """Return a copy of this writer that uses the given file layout strategy."""
        return TableWriter(self.table, self._claim, layout)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        positions: Positions | None = None,
    ) -> int:
        """Create the table, or overwrite its data, schema and partitioning; return the row count.

        Unpartitioned data keeps its distribution and sort order.
        """
        write = self._next(
            df.schema, positions, partition_by=[*partition_by], whole_table=True
        )
        if write.number == 1:
            return self._store(df, write)
        with self._staging(write) as stage:
            stage.add(df)
            self._apply(stage)
        return stage.row_count

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        drop_if_empty: Iterable[str | None] = (),
        positions: Positions | None = None,
    ) -> int:
        """Overwrite the ``column`` partitions that appear in ``df``; return the row count.

        Partitions in ``drop_if_empty`` that receive no rows are dropped; no other file changes.
        The write is not staged, so ``df`` must come from another table that a retry can reread.
        """
        if not self.table.exists():
            return self.replace(df, [column], positions)
        if self.table.partition_by != [column]:
            raise IncompatibleSchemaError(
                f"{self.table.name} is not partitioned by {column} alone"
            )
        schema = widen_type(self.table.schema, df.schema)
        write = self._next(schema, positions, partitions=list(drop_if_empty))
        return self._store(conform_to_schema(df, schema), write)

    def append(
        self,
        df: DataFrame,
        load_id: str,
        partition_by: Sequence[str] = (),
        positions: Positions | None = None,
    ) -> int:
        """Append a load, adding any new fields to the table schema; return the row count.

        Each load has its own subfolder in every partition. Retrying a failed load therefore
        overwrites its partial output instead of duplicating rows, and downstream stages can read
        loads incrementally. Existing files are rewritten only if the table is not yet partitioned
        by the requested columns, for example when a feed's first files had no event times.
        """
        table = self.table
        partition_cols = [*partition_by, LOAD_ID]
        df = df.withColumn(LOAD_ID, F.lit(load_id))
        schema = widen_type(table.schema, df.schema)
        if set(partition_cols) <= set(table.partition_by):
            partition_cols = table.partition_by
        elif table.exists():
            log.warning(
                "rewriting %s once, to partition it by %s",
                table.name,
                ", ".join(partition_cols),
            )
            self.replace(conform_to_schema(table.read(), schema), partition_cols)
        write = self._next(
            schema, positions, partition_by=partition_cols, load_id=load_id
        )
        return self._store(conform_to_schema(df, schema), write)

    def add_files(self, df: DataFrame) -> int:
        """Append rows to their partitions as new files; return the row count.

        A failure may leave a partial write, so a retry must exclude rows already written. The
        partitions are therefore logged as changed both before and after the files are written.
        """
        table = self.table
        schema = widen_type(self.table.schema, df.schema)
        partitions = list(table.partitions_of(df))
        if not partitions:
            return 0
        self._finish(
            self._next(schema, None, partitions=partitions), [[p] for p in partitions]
        )
        df = self._arrange(conform_to_schema(df, schema), table.partition_by)
        result = write_files(df, table.location, table.partition_by, mode="append")
        self._finish(self._next(schema, None, partitions=partitions), [])
        return result.rows

    @contextmanager
    def rewriting(
        self,
        source_schema: StructType,
        partition_by: Sequence[str] = (),
        positions: Positions | None = None,
    ) -> Iterator[StagedWrite]:
        """Yield a staged write that overwrites its partitions if the block exits successfully.

        New fields in ``source_schema`` are added to the table. ``partition_by`` applies only if
        the table does not exist yet.
        """
        exists = self.table.exists()
        partition_cols = self.table.partition_by if exists else [*partition_by]
        schema = widen_type(self.table.schema, source_schema)
        whole_table = not (exists and partition_cols)
        write = self._next(
            schema, positions, partition_by=partition_cols, whole_table=whole_table
        )
        with self._staging(write) as stage:
            yield stage
            if stage.partitions or not exists:
                self._apply(stage)
            else:
                self._advance(positions)
            stage.afterwards()

    def recover(self) -> None:
        """Complete any pending write left by a failed run by copying its staged data again."""
        if write := self.table.progress.unfinished():
            log.warning(
                "finishing a write of %s from %s", self.table.name, write.staged_at
            )
            self._copy_in(write)

    @contextmanager
    def _staging(self, write: WriteRecord) -> Iterator[StagedWrite]:
        table = self.table
        with table.state.temporary("staged", keep_if=table.progress.unfinished) as name:
            yield StagedWrite(
                dataclasses.replace(write, staged_at=f"{table.state_path}/{name}")
            )

    def _apply(self, stage: StagedWrite) -> None:
        write = dataclasses.replace(stage.write, partitions=list(stage.partitions))
        self._claim.require_held()
        self.table.progress.begin(write)
        self._copy_in(write)

    def _advance(self, positions: Positions | None) -> None:
        """Commit new source positions when the input caused no changes to the table."""
        write = self._next(self.table.schema, positions)
        if write.positions != self.table.progress.latest().positions:
            self._finish(write, [])

    def _copy_in(self, write: WriteRecord) -> None:
        spark = self.table.spark
        if not write.partition_by:
            # A high open cost stops Spark from packing files into one task, preserving the layout.
            max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
            spark = clone_session(
                spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
            )
        reader = spark.read.schema(write.schema).option("recursiveFileLookup", True)
        staged_df = reader.parquet(write.staged_at)
        if len(write.partition_by) > 1 and not write.whole_table:
            # Dynamic partition overwrite replaces only the subpartitions that receive rows.
            target_df = self.table.declared_rows().filter(
                self.table.is_in(write.partitions)
            )
            partition_dfs = [
                df.select(write.partition_by).distinct()
                for df in (target_df, staged_df)
            ]
            self._drop(self.table.partitions_of(DataFrame.subtract(*partition_dfs)))
        self._store(staged_df, write)

    def _store(self, df: DataFrame, write: WriteRecord) -> int:
        table = self.table
        is_partial = not write.whole_table
        df = self._arrange(df, [name for name in write.partition_by if name != LOAD_ID])
        self._claim.require_held()
        mode = "partitions" if is_partial else "whole"
        result = write_files(df, table.location, write.partition_by, mode=mode)
        empty_partitions = (
            set(write.partitions) - result.leading_values if is_partial else set()
        )
        self._drop(empty_partitions)
        write = dataclasses.replace(
            write, partitions=[*result.leading_values, *empty_partitions]
        )
        self._finish(write, result.partitions if is_partial else None)
        log.info("wrote %d rows to %s", result.rows, table.name)
        return result.rows

    def _finish(
        self, write: WriteRecord, added: Sequence[Sequence[str | None]] | None
    ) -> None:
        self._claim.require_held()
        self.table.progress.record(write)
        self.table.announce(write, added)

    def _drop(self, partitions: Iterable[str | None]) -> None:
        table = self.table
        for value in partitions:
            self._claim.require_held()
            drop_partition(
                table.spark, table.name, table.location, table.partition_by, value
            )

    def _next(
        self, schema: StructType, positions: Positions | None, **overrides
    ) -> WriteRecord:
        latest = self.table.progress.latest()
        merged_positions = {**latest.positions, **(positions or {})}
        ddl = schema.toNullable().toDDL()
        next_write = WriteRecord(
            latest.number + 1, ddl, latest.partition_by, merged_positions
        )
        return dataclasses.replace(next_write, **overrides)
