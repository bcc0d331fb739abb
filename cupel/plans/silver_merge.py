"""Merge deduplicated events into Silver. Cost scales with the batch and affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import field_or_null, pack_columns, quoted
from cupel.scratch import materialize
from cupel.sinks.evolution import conform_to_schema
from cupel.sinks.writer import StagedWrite, TableWriter


def stage_merge(
    writer: TableWriter,
    stage: StagedWrite,
    events: DataFrame,
    index_entries: DataFrame,
    order_by: Sequence[str],
    count_as: str | None = None,
) -> tuple[DataFrame, int]:
    """Stage the affected date partitions and return the changed rows and their count.

    ``index_entries`` is the index lookup result for ``events``. An event replaces its stored row
    only if it ranks strictly higher. Silver is read once, pruned to the partitions that gain or
    lose a row. If ``count_as`` is set, that column accumulates for every matched event, even when
    the stored row is not replaced.
    """
    table = writer.table
    joined = conform_to_schema(events, stage.schema).join(
        index_entries, "event_id", "left"
    )
    stored_rank = F.struct(
        *[field_or_null(joined, "_stored", col).alias(col) for col in order_by]
    )
    should_upsert = F.isnull("_stored") | (pack_columns(order_by) > stored_rank)
    if count_as:
        stored_count = F.coalesce(field_or_null(joined, "_stored", count_as), F.lit(1))
        total = F.col(quoted(count_as)) + F.when(F.isnull("_stored"), 0).otherwise(
            stored_count
        )
        joined = materialize(joined.withColumn(count_as, total))

    # Write updates to separate files so that Spark knows their size. If they are small enough to
    # broadcast, the other rows in their partitions are never shuffled by event_id.
    merge_columns = {
        "_was_in": F.col("_stored.date"),
        "_is_update": F.isnotnull("_stored"),
    }
    upserts = joined.filter(should_upsert).withColumns(merge_columns).drop("_stored")
    changed = stage.add(upserts, leaving="_was_in", apart_by="_is_update")
    count = stage.row_count
    replaced_ids = changed.filter("_is_update").select("event_id")

    if count_as:
        stale = joined.filter(~should_upsert).select(
            "event_id", quoted(count_as), "_stored.date"
        )
        if dates := table.partitions_of(stale):
            stored = table.read_partitions(dates).drop(count_as)
            recounted = stored.join(stale.drop("date"), "event_id")
            recounted = stage.add(conform_to_schema(recounted, stage.schema))
            changed = changed.unionByName(recounted, allowMissingColumns=True)
            count = stage.row_count
            replaced_ids = replaced_ids.union(recounted.select("event_id"))

    if stage.partitions:
        unchanged = table.read_partitions(stage.partitions).join(
            replaced_ids, "event_id", "left_anti"
        )
        stage.add(conform_to_schema(unchanged, stage.schema))
    return changed, count
