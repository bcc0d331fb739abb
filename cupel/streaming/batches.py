"""Exactly-once micro-batch writes using ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.scratch import job_scratch
from cupel.sinks.table import Table
from cupel.sinks.writer import TableWriter


def start_foreach_batch(
    stream: DataFrame,
    table: Table,
    source: str,
    write_batch: Callable[[TableWriter, DataFrame, int], object],
    *,
    then: Callable[[], object] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(writer, batch_df, batch_number)`` per micro-batch.

    Spark replays the last batch after a failure. ``write_batch`` must commit the batch number as
    the table's position for ``source`` so that already committed batches are skipped. ``then()``
    runs after every batch, even a skipped one, since it may have caused the failure.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running. Otherwise
    it stops after processing the data that was available at startup.
    """

    @job_scratch(table.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with table.writer() as writer:
            if batch_id >= table.position(source):
                write_batch(writer, batch_df, batch_id + 1)
            else:
                # Spark commits streaming state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("overwrite").save()
        if then:
            then()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    stream_writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return stream_writer.start(
        checkpointLocation=f"{table.state_path}/position-{source}"
    )
