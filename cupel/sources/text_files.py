"""Read raw files as lines of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.conversion import has_text
from cupel.scratch import materialize
from cupel.sources.naming import source_file

# By default Spark also splits lines on a bare carriage return, which is valid JSON whitespace.
_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}


def read_lines(
    spark: SparkSession, landing: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read non-blank lines as ``raw_line`` from ``paths``, or from all files under ``landing``."""
    lines_df = spark.read.text(list(paths or [landing]), **_READ_OPTIONS)
    return lines_df.filter(has_text(F.col("value"))).select(
        _raw_line(), source_file(spark, landing).alias("_source_file")
    )


def read_archive(spark: SparkSession, landing: str) -> DataFrame:
    """Read every line under ``landing`` with its ``source_file``, ``line_no`` and delivery time.

    Large files are read in multiple splits. Lines are numbered within each split and offset by the
    line count of the preceding splits, so no file has to go through a single task.
    """
    split_keys = ["source_file", "split_start"]
    lines_df = materialize(
        spark.read.text(landing, **_READ_OPTIONS).select(
            source_file(spark, landing).alias("source_file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.monotonically_increasing_id().alias("position"),
            _raw_line(),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(*split_keys, (cumulative_lines - F.col("last")).alias("shift"))
    )
    return lines_df.join(offsets_df, split_keys).selectExpr(
        "source_file", "position + shift AS line_no", "delivered_at", "raw_line"
    )


def _raw_line() -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    line = F.col("value")
    stripped = F.left(line, F.length(line) - 1)
    return F.when(line.endswith("\r"), stripped).otherwise(line).alias("raw_line")
