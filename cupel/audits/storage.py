"""Audits of a table's file layout, which determines its read cost.

Pass DataFrames read directly from a file scan, since only those expose file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import quoted
from cupel.functions.numbers import safe_divide
from cupel.operators.running import with_running_sum

# Below this size, opening a file costs about as much as reading it.
SMALL_FILE_BYTES = 16 * 1024 * 1024


def compute_partition_sizes(
    df: DataFrame, partition_col: str, small: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count the rows, files, bytes and files under ``small`` bytes in each partition."""
    file_size = F.col("_metadata.file_size")
    files_df = df.groupBy(
        partition_col, "_metadata.file_path", file_size.alias("bytes")
    ).count()
    return files_df.groupBy(partition_col).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("bytes").alias("byte_count"),
        F.count_if(F.col("bytes") < small).alias("small_files"),
    )


def estimate_lookup_cost(df: DataFrame, column: str) -> DataFrame:
    """Estimate the mean files opened by a point lookup on ``column``, weighted by value frequency.

    Data skipping prunes a file unless the value is within its min/max range. Instead of testing
    every value against every file, a sweep line sorts the values together with the range bounds
    and uses a running sum to count the open ranges.
    """
    values_df = df.select(
        F.col(quoted(column)).alias("value"), "_metadata.file_path"
    ).dropna()
    bounds_df = (
        values_df.groupBy("file_path")
        .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
        .selectExpr("stack(2, least, -1, greatest, 1) AS (value, side)", "0L AS count")
    )
    lookups_df = values_df.groupBy("value").count().withColumn("side", F.lit(0))
    sweep_points_df = bounds_df.unionByName(lookups_df)
    open_ranges_df = with_running_sum(
        sweep_points_df, [], ["value", "side"], -F.col("side"), "open"
    )
    file_count = F.count_if(F.col("side") > 0)
    avg_files_opened = safe_divide(
        F.sum(F.col("open").cast("double") * F.col("count")), F.sum("count")
    )
    return open_ranges_df.agg(
        F.lit(column).alias("column_name"),
        file_count.alias("file_count"),
        avg_files_opened.alias("files_opened"),
        safe_divide(avg_files_opened, file_count).alias("share_opened"),
    )
