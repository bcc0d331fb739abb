"""A narrow index table that maps each Silver event to its date partition and ranking columns.

It lets a merge choose which version of an event to keep without scanning Silver. The index is a
regular table, hash-partitioned by event ID. Merges only append to it, and the latest entry per ID
takes precedence. It is fully derived from Silver and is rebuilt whenever it misses a Silver write.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.events import LOAD_ID
from cupel.functions.columns import pack_columns, quoted
from cupel.lakehouse import Lakehouse
from cupel.scratch import materialize_with_metrics

# Session configs for the minimum bucket count and the target entries per bucket. A rebuild adds
# buckets above that target, so the data scanned per ID lookup does not grow with Silver.
BUCKETS_SETTING = "spark.cupel.idBuckets"
_BUCKETS = 32
BUCKET_ROWS_SETTING = "spark.cupel.idBucketRows"
_BUCKET_ROWS = 50_000_000

# Rebuild after this many Silver writes to remove superseded entries and their small files.
_WRITES_PER_REBUILD = 200

# Pruning is worthwhile once the index has at least this many times as many rows as the batch.
_MIN_PRUNING_FACTOR = 4


class EventIndex:
    """Event ID index for a lakehouse's Silver table. Use only while holding Silver's write lock.

    Stores ``date`` and any of ``columns`` that exist in Silver.
    """

    def __init__(self, lake: Lakehouse, columns: Sequence[str]) -> None:
        self.table = lake.beside_events("silver", "index")
        self._silver = lake.silver
        self._wanted = [*columns, "date"]

    def lookup(self, batch_df: DataFrame, batch_row_count: int) -> DataFrame:
        """Return each indexed ``event_id`` in the batch with its latest entry as ``_stored``.

        The result may also include IDs outside the batch. If the batch is small relative to the
        index, only the matching buckets are read and only the matching entries are shuffled.
        """
        self.catch_up()
        if batch_row_count * _MIN_PRUNING_FACTOR > self.table.position("entries"):
            entries_df = self.table.read()
        else:
            bucket = _event_id_bucket(self.table.position("buckets")).cast("string")
            ids_df = batch_df.select("event_id").distinct()
            ids_df, metrics = materialize_with_metrics(
                ids_df, buckets=F.collect_set(bucket)
            )
            entries_df = self.table.read_partitions(metrics["buckets"]).join(
                ids_df, "event_id", "left_semi"
            )
        latest_entry = F.max_by(pack_columns(self._columns()), LOAD_ID)
        return entries_df.groupBy("event_id").agg(latest_entry.alias("_stored"))

    def add(self, changed_df: DataFrame, row_count: int) -> None:
        """Append entries for the Silver rows inserted or updated since the last ``lookup``."""
        if row_count:
            with self.table.writer() as writer:
                positions = self._positions(
                    entries=self.table.position("entries") + row_count
                )
                entries_df = self._entries(changed_df, self.table.position("buckets"))
                writer.append(entries_df, self._load_id(), ["id_bucket"], positions)

    def catch_up(self) -> None:
        """Rebuild the index if it is stale, has too many loads or needs more buckets."""
        missed_writes = self._silver.progress.after(
            self.table.position(self._silver.name)
        )
        writes_since_rebuild = (
            self._silver.progress.latest().number - self.table.position("rebuilt_at")
        )
        required_buckets = self._buckets_for(self.table.position("entries"))
        if (
            any(write.partitions or write.whole_table for write in missed_writes)
            or set(self.table.schema.names)
            != {"event_id", *self._columns(), "id_bucket", LOAD_ID}
            or writes_since_rebuild >= _WRITES_PER_REBUILD
            or required_buckets > 2 * self.table.position("buckets")
        ):
            self.rebuild(self._silver.read().count())

    def rebuild(self, row_count: int) -> None:
        """Overwrite the index with one entry for each of Silver's ``row_count`` rows."""
        num_buckets = self._buckets_for(row_count)
        rebuilt_at = self._silver.progress.latest().number
        entries_df = self._entries(self._silver.read(), num_buckets)
        with self.table.writer() as writer:
            writer.replace(
                entries_df.withColumn(LOAD_ID, F.lit(self._load_id())),
                ["id_bucket", LOAD_ID],
                self._positions(
                    entries=row_count, buckets=num_buckets, rebuilt_at=rebuilt_at
                ),
            )

    def _buckets_for(self, entry_count: int) -> int:
        conf = self.table.spark.conf
        required_buckets = math.ceil(
            entry_count / int(conf.get(BUCKET_ROWS_SETTING, str(_BUCKET_ROWS)))
        )
        return max(required_buckets, int(conf.get(BUCKETS_SETTING, str(_BUCKETS))))

    def _columns(self) -> list[str]:
        silver_columns = self._silver.schema.names
        return [name for name in dict.fromkeys(self._wanted) if name in silver_columns]

    def _entries(self, events_df: DataFrame, num_buckets: int) -> DataFrame:
        columns = map(quoted, self._columns())
        return events_df.select(
            "event_id", *columns, _event_id_bucket(num_buckets).alias("id_bucket")
        )

    def _load_id(self) -> str:
        """Return a load ID for Silver's latest write that sorts after all earlier load IDs."""
        return f"write-{self._silver.progress.latest().number:010d}"

    def _positions(self, **index_stats: int) -> dict[str, int]:
        return {self._silver.name: self._silver.progress.latest().number, **index_stats}


def _event_id_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(num_buckets))
