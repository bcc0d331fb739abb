"""Incremental discovery of files not yet loaded by a successful run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cupel.sources.listing import iter_path_batches

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def process_new_files(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    load: Callable[[Iterator[list[str]], int], None],
) -> None:
    """Call ``load(path_batches, batch_number)`` with the paths of all new files under ``landing``.

    Spark's file stream source tracks the files it has seen in ``checkpoint``. They are committed
    only after ``load`` returns. If it raises, the next call retries the same files with the same
    batch number before processing newer ones. The stream only lists the files, so each load can
    read them with its own schema. Batch numbers start at 1.
    """
    errors = []

    def process_batch(listing_df: DataFrame, batch_id: int) -> None:
        path_batches = iter_path_batches(listing_df)
        try:
            if first_batch := next(path_batches, None):
                load(chain([first_batch], path_batches), batch_id + 1)
        except Exception as error:
            errors.append(error)
            raise

    # The default maxFileAge would skip new files that are over a week older than the newest one.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    files_df = spark.readStream.load(landing, "binaryFile", _LISTING_SCHEMA, **options)
    writer = (
        files_df.select("path")
        .writeStream.foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    try:
        writer.start(checkpointLocation=checkpoint).awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
