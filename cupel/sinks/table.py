"""A Parquet catalog table whose writes are safe to retry."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import ReadOnlyTableError
from cupel.folders import Folder
from cupel.functions.columns import quoted, sql_text
from cupel.sinks import catalog
from cupel.sinks.lock import Lease, exclusive
from cupel.sinks.progress import ProgressLog, WriteRecord
from cupel.sinks.writer import TableWriter


class Table:
    """A standard Hive-layout Parquet table, with its commit log in a sibling folder.

    A partition is identified by the string value of its leading partition column. An
    unpartitioned table is treated as the single partition ``None``.
    """

    def __init__(
        self, spark: SparkSession, database: str, database_path: str, table: str
    ) -> None:
        self.spark = spark
        self.database = database
        self.home = database_path
        self.name = f"{database}.{table}"
        self.location = f"{database_path}/{table}"
        self.state_path = f"{database_path}/{table}.state"
        self.state = Folder(spark, self.state_path)
        self.progress = ProgressLog(self.state)
        self._in_catalog = WriteRecord()

    def sql_name(self) -> str:
        """Return the table name for SQL, after syncing the catalog and finishing pending writes."""
        with self.at_rest() if self.progress.unfinished() else nullcontext():
            self._catch_up()
        return self.name

    def exists(self) -> bool:
        """Return whether the table exists in the synced catalog."""
        return self.spark.catalog.tableExists(self.sql_name())

    def read(self) -> DataFrame:
        """Read the table, with its columns in the order in which they were written."""
        df = self.spark.table(self.sql_name())
        if not self._in_catalog.partition_by:
            return df
        return df.selectExpr(*map(quoted, self.schema.names))

    def read_partitions(self, values: Iterable[str | None]) -> DataFrame:
        """Read the given partitions, pruning all others from the scan."""
        return self.read().filter(self.is_in(values))

    def declared_rows(self) -> DataFrame:
        """Refresh the table and read its current files, even if a write is in progress."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def is_in(self, values: Iterable[str | None]) -> Column:
        """Build a predicate for the given partitions that supports metastore partition pruning."""
        values = set(values)
        if not self.partition_by:
            return F.lit(None in values)
        name = self.partition_by[0]
        sql_type = self.schema[name].dataType.simpleString()
        literals = ", ".join(
            f"CAST({sql_text(value)} AS {sql_type})" for value in values - {None}
        )
        predicates = [f"{quoted(name)} IN ({literals})"] if literals else ["false"]
        if None in values:
            predicates.append(f"{quoted(name)} IS NULL")
        return F.expr(" OR ".join(predicates))

    @property
    def schema(self) -> StructType:
        """The schema as of the latest write; empty before the first write."""
        return self.progress.latest().columns

    @property
    def partition_by(self) -> list[str]:
        """The partition columns."""
        return self.progress.latest().partition_by

    @property
    def partition_value(self) -> Column:
        """An expression for a row's leading partition value, as a string."""
        value = (
            F.col(quoted(self.partition_by[0])) if self.partition_by else F.lit(None)
        )
        return value.cast("string")

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Collect the distinct partition values of ``df`` to the driver."""
        return {
            value for (value,) in df.select(self.partition_value).distinct().collect()
        }

    def position(self, source: str) -> int:
        """Return the committed read position of ``source``, or 0 if there is none."""
        return self.progress.latest().positions.get(source, 0)

    def link(self, path: str) -> None:
        """Register existing Parquet files as an external table that jobs treat as read-only."""
        catalog.create_database(self.spark, self.database, self.home)
        catalog.register_external_table(self.spark, self.name, path)

    @contextmanager
    def at_rest(self) -> Iterator[Lease]:
        """Hold the write lock for the block, first recovering any write left by a failed run."""
        with exclusive(Folder(self.spark, f"{self.state_path}/claims")) as lease:
            self._catch_up()
            TableWriter(self, lease).recover()
            yield lease

    @contextmanager
    def writer(self) -> Iterator[TableWriter]:
        """Acquire the write lock and yield a writer for the table."""
        with self.at_rest() as lease:
            self._take_ownership()
            yield TableWriter(self, lease)

    def announce(
        self, write: WriteRecord, added: Sequence[Sequence[str | None]] | None = None
    ) -> None:
        """Update the catalog to reflect ``write``, registering the ``added`` partitions.

        If ``added`` is ``None``, all partitions are discovered by listing. The catalog entry is
        recreated only if the partitioning or an existing column has changed.
        """
        spark = self.spark
        new_columns = write.columns_added_since(self._in_catalog)
        if new_columns is None or not spark.catalog.tableExists(self.name):
            catalog.create_database(spark, self.database, self.home)
            catalog.declare_table(
                spark, self.name, self.location, write.schema, write.partition_by
            )
        else:
            catalog.add_columns(spark, self.name, new_columns)
            if added is None and write.partition_by:
                catalog.sync_partitions(spark, self.name)
            catalog.add_partitions(spark, self.name, write.partition_by, added or [])
        catalog.set_write_number(spark, self.name, write.number)
        self._in_catalog = write

    def _take_ownership(self) -> None:
        """Mark the table as owned by this library; raise rather than overwrite external data."""
        if not self.state.has("_owned"):
            if self.exists() or Folder(self.spark, self.location).has("."):
                raise ReadOnlyTableError(
                    f"{self.name} is maintained elsewhere; import a copy"
                )
            self.state.touch("_owned")

    def _catch_up(self) -> None:
        # Another process may have written since the last sync. A shared metastore already reflects
        # that, but a session-local catalog does not, and it starts out empty.
        latest = self.progress.latest()
        if latest.number == self._in_catalog.number:
            return
        version = catalog.get_write_number(self.spark, self.name)
        if version < latest.number:
            self._in_catalog = (
                self.progress.numbered(version) if version else WriteRecord()
            )
            self.announce(latest)
        self.spark.catalog.refreshTable(self.name)
        self._in_catalog = latest
