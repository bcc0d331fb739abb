"""File layout and clustering for data skipping with Parquet min/max statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import (
    pack_columns,
    quoted,
    require_columns,
    row_hash,
    sql_text,
)
from cupel.scratch import materialize, materialize_with_metrics

# Used when no file count is given: target rows per file, and enough files to allow data skipping.
_ROWS_PER_FILE = 4_000_000
_MIN_FILES = 32

# A partition that reaches this row count is split into at least this many files. With fewer, each
# Z-ordered file would span most of some column's value range.
_MIN_PARTITION_ROWS = 256
_MIN_PARTITION_FILES = 16

_MAX_BITS_PER_COLUMN = 12
_SAMPLES_PER_BUCKET = 100


def range_partition_and_sort(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns``, so each output file covers a disjoint range.

    Add a second column if a single value of the first can have too many rows for one file.
    """
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def cluster_by_z_order(
    rows: DataFrame, columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Z-order rows into ``num_files`` partitions, each covering a narrow range of all ``columns``.

    Values are mapped to quantile buckets, so skew and outliers do not reduce resolution and any
    sortable type is supported. A binary search over the bucket bounds yields one bit per step,
    and alternating between the columns interleaves the bits into the Z-value.
    """
    require_columns(rows, columns)
    if not columns:
        raise ValueError("Z-ordering needs at least one column")
    row_count = max(rows.count(), 1)
    num_files = num_files or max(_MIN_FILES, math.ceil(row_count / _ROWS_PER_FILE))
    num_bits = _bits_per_column(num_files, len(columns))
    bounds = _estimate_bucket_bounds(
        rows.select(*map(quoted, columns)), row_count, 2**num_bits
    )

    clustered_df = _with_z_value(rows, bounds, num_bits).repartitionByRange(
        num_files, "_z", "_spread"
    )
    return clustered_df.sortWithinPartitions("_z", *map(quoted, columns)).drop(
        "_z", "_spread"
    )


def z_ordered_partitions(
    rows: DataFrame,
    partition_by: Sequence[str],
    columns: Sequence[str],
    rows_per_file: int,
) -> DataFrame:
    """Cluster rows so that a partitioned write splits each table partition into Z-ordered files.

    Bucket bounds are computed per partition, because ids that increase over time would fall into
    few table-wide buckets on any one date. Each task writes at most one file per partition. The
    bounds come from a fixed-size sample per file and affect only the layout, not correctness.
    """
    require_columns(rows, columns)
    partition_key = F.to_json(pack_columns(partition_by)) if partition_by else F.lit("")
    keyed_df = rows.withColumn("_partition", partition_key)
    row_count = F.count("*")
    min_files = F.when(row_count >= _MIN_PARTITION_ROWS, _MIN_PARTITION_FILES)
    num_files = F.greatest(F.ceil(row_count / rows_per_file), min_files).cast("int")
    sample_rate = (num_files * _SAMPLES_PER_BUCKET / row_count).alias("_rate")
    sizes_df = keyed_df.groupBy("_partition").agg(
        num_files.alias("_files"), sample_rate
    )
    sizes_df, metrics = materialize_with_metrics(sizes_df, most=F.max("_files"))
    max_files = metrics["most"] or 1
    num_bits = _bits_per_column(max_files, len(columns))

    projected_df = keyed_df.select("_partition", *map(quoted, columns)).join(
        sizes_df, "_partition"
    )
    sample_df = materialize(
        projected_df.filter(F.rand(0) < F.col("_rate")).withColumn("_rate", F.rand(1))
    )
    bounds = {
        name: F.col(f"_bounds.col{index}")
        for index, name in enumerate(columns, start=1)
    }
    bounds_struct = F.struct(
        *[_quantiles(F.col(quoted(name)), F.lit(2**num_bits)) for name in columns]
    )
    bounds_df = sample_df.groupBy("_partition").agg(bounds_struct.alias("_bounds"))
    sort_key = F.struct("_z", "_spread")
    layouts = _with_z_value(
        sample_df.join(bounds_df, "_partition"), bounds, num_bits
    ).groupBy("_partition")
    file_bounds = _quantiles(sort_key, F.first("_files")).alias("_cuts")
    layouts = materialize(layouts.agg(file_bounds).join(bounds_df, "_partition"))

    assigned_df = _with_z_value(
        keyed_df.join(layouts, "_partition", "left"), bounds, num_bits
    )
    assigned_df = assigned_df.withColumn("_file", F.lit(0))
    for step in (2**bit for bit in reversed(range((max_files - 1).bit_length()))):
        in_upper_half = sort_key >= F.get("_cuts", F.col("_file") + step)
        assigned_df = assigned_df.withColumn(
            "_file", F.col("_file") + F.when(in_upper_half, step).otherwise(0)
        )
    num_tasks = max(
        max_files, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    task_id = F.pmod(
        F.pmod(F.hash("_partition"), F.lit(num_tasks)) + F.col("_file"),
        F.lit(num_tasks),
    )
    clustered_df = assigned_df.drop("_bounds", "_cuts").repartitionById(
        num_tasks, task_id
    )
    sorted_df = clustered_df.sortWithinPartitions(
        *partition_by, "_z", *map(quoted, columns)
    )
    return sorted_df.select(*map(quoted, rows.columns))


def _bits_per_column(num_files: int, columns: int) -> int:
    return min(
        num_files.bit_length() // columns + 3, _MAX_BITS_PER_COLUMN, 62 // columns
    )


def _with_z_value(
    rows: DataFrame, bounds: dict[str, Column], num_bits: int
) -> DataFrame:
    """Add ``_z`` and a ``_spread`` tiebreaker so rows with equal Z-values can span files."""
    bucket_cols = [f"_bucket_{index}" for index in range(len(bounds))]
    initial_cols = {"_z": F.lit(0).cast("bigint"), "_spread": row_hash(rows)}
    keyed_df = rows.withColumns(dict.fromkeys(bucket_cols, F.lit(0)) | initial_cols)
    for step in (2**bit for bit in reversed(range(num_bits))):
        for name, bucket_col in zip(bounds, bucket_cols, strict=True):
            in_upper_half = F.col(quoted(name)) >= F.get(
                bounds[name], F.col(bucket_col) + step
            )
            bit = F.when(in_upper_half, 1).otherwise(0)
            keyed_df = keyed_df.withColumns(
                {
                    bucket_col: F.col(bucket_col) + bit * step,
                    "_z": F.col("_z") * 2 + bit,
                }
            )
    return keyed_df.drop(*bucket_cols)


def _quantiles(value: Column, num_buckets: Column) -> Column:
    """Build an aggregate that returns the lower bound of each equal-frequency bucket."""
    sorted_values = F.sort_array(F.collect_list(value))
    return F.transform(
        F.sequence(F.lit(0), num_buckets - 1),
        lambda bucket: F.get(
            sorted_values, (bucket / num_buckets * F.size(sorted_values)).cast("int")
        ),
    )


def _estimate_bucket_bounds(
    rows: DataFrame, row_count: int, num_buckets: int
) -> dict[str, Column]:
    """Return an array of equal-frequency bucket lower bounds for each column.

    The bounds come from a sample of fixed expected size and affect only the layout.
    """
    columns = rows.columns
    sample_df = rows.sample(
        min(1.0, num_buckets * _SAMPLES_PER_BUCKET / row_count), seed=0
    )
    bound_exprs = [
        _quantiles(F.col(quoted(name)), F.lit(num_buckets)) for name in columns
    ]
    bounds_row = sample_df.agg(
        *[expr.cast("array<string>") for expr in bound_exprs]
    ).first()
    column_types = dict(rows.dtypes)
    return {
        name: F.expr(
            f"CAST(array({', '.join(map(sql_text, bounds))}) AS array<{column_types[name]}>)"
        )
        for name, bounds in zip(columns, bounds_row, strict=True)
    }
