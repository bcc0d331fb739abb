"""Running totals, rolling distinct counts and quantiles for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import any_of, build_join_condition
from cupel.functions.numbers import zero_if_null
from cupel.scratch import materialize


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running sum of ``value`` per key, treating nulls as 0.

    A plain window would sort all rows of a key in one task. Instead, rows are range-partitioned
    into evenly sized chunks regardless of key boundaries. Each chunk sums its own rows, starting
    from an offset row with the total of the key's earlier chunks. Range boundaries are sampled,
    so the chunks are materialized to keep them stable across later stages and task retries.
    """
    chunked_df = materialize(
        df.withColumn("_value", zero_if_null(value))
        .repartitionByRange(*keys, *order_by)
        .withColumn("_chunk", F.spark_partition_id())
    )
    chunk_keys = [*keys, "_chunk"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only keys that cross a chunk boundary need an offset, so this has fewer rows than chunks.
    offsets_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(F.sum("_value").alias("_total"))
        .select(
            *chunk_keys,
            F.sum("_total").over(preceding_window).alias("_value"),
            F.lit(True).alias("_opens"),
        )
        .filter(F.col("_value").isNotNull())
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(F.desc("_opens"), *order_by)
    return (
        chunked_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn(name, F.sum("_value").over(chunk_window))
        .filter(F.col("_opens").isNull())
        .drop("_value", "_chunk", "_opens")
    )


def count_rolling_distinct(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    window_sizes: Mapping[str, int],
    new_as: str | None = None,
) -> DataFrame:
    """Compute exact rolling distinct counts of the non-null values in ``value_col``, per key.

    ``period_col`` is an integer column, such as a day number. ``window_sizes`` maps output columns
    to window lengths in periods. A row is returned for each period whose longest window contains
    a value. If ``new_as`` is set, that column counts the values seen for the first time.

    Within a window, only a value's latest occurrence is counted. Each occurrence therefore only
    needs the number of periods it remains the latest, and can be aggregated before the explode.
    """
    value_window = Window.partitionBy(*keys, value_col).orderBy(period_col)
    periods_as_latest = F.least(
        F.lead(period_col).over(value_window) - F.col(period_col),
        F.lit(max(window_sizes.values())),
    )
    conditions = {name: F.col("_age") < size for name, size in window_sizes.items()}
    if new_as:
        conditions[new_as] = F.col("_is_first") & (F.col("_age") == 0)
    count_exprs = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        df.filter(F.col(value_col).isNotNull())
        .select(*keys, period_col, value_col)
        .distinct()
        .withColumns(
            {
                "_lasts": periods_as_latest,
                "_is_first": F.lag(period_col).over(value_window).isNull(),
            }
        )
        .groupBy(*keys, period_col, "_lasts", "_is_first")
        .count()
        .withColumn("_age", F.explode(F.sequence(F.lit(0), F.col("_lasts") - 1)))
        .groupBy(*keys, (F.col(period_col) + F.col("_age")).alias(period_col))
        .agg(*count_exprs)
    )


def exact_percentiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles (1 to 100) of an integer column, per key.

    ``counts_df`` has one row per key and value, with its frequency in ``count``. Values are
    grouped into blocks of 4096. One window runs over a key's blocks, and a second runs only
    within the blocks that contain a requested percentile.
    """
    values_df = counts_df.withColumn("_block", F.shiftright(value, 12))
    block_keys = [*keys, "_block"]
    key_window = Window.partitionBy(*keys)

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= F.col("_all") * percentile

    preceding_count = F.col("_through") - F.col("_size")
    cumulative_count = F.col("_through")
    blocks_df = (
        values_df.groupBy(*block_keys)
        .agg(F.sum("count").alias("_size"))
        .withColumn("_through", F.sum("_size").over(key_window.orderBy("_block")))
        .withColumn("_all", F.sum("_size").over(key_window))
        .filter(
            any_of(
                reaches_percentile(cumulative_count, p)
                & ~reaches_percentile(preceding_count, p)
                for p in percentiles.values()
            )
        )
    )
    rank_in_block = F.sum("count").over(Window.partitionBy(*block_keys).orderBy(value))
    ranked_df = (
        values_df.alias("row")
        .join(
            blocks_df.alias("block"), build_join_condition("row", "block", block_keys)
        )
        .select("row.*", "_through", "_size", "_all")
        .withColumn("_rank", preceding_count + rank_in_block)
    )
    return ranked_df.groupBy(*keys).agg(
        *[
            F.min(
                F.when(reaches_percentile(F.col("_rank"), percentile), F.col(value))
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )
