"""Utilities for writing a table's Parquet files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import quoted
from cupel.session import WRITE_SETTINGS, with_settings

# Config key and default for the target file size within a partition, measured in shuffle bytes.
FILE_SIZE_SETTING = "spark.cupel.fileSize"
_DEFAULT_FILE_SIZE = "128m"

# Maximum concurrent writers per task before it falls back to sorting the remaining rows by partition.
_MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class WriteResult:
    """The row count and output partitions of a write, with partition values as strings."""

    rows: int
    partitions: list[list[str | None]]

    @property
    def leading_values(self) -> set[str | None]:
        """The distinct values of the first partition column, using ``None`` if unpartitioned."""
        return {values[0] if values else None for values in self.partitions}


def clustered(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns to avoid writing many small files.

    A rebalance, unlike a plain repartition, splits a skewed partition across several tasks.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def as_stored(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Avoid a shuffle or sort when writing rows that are still clustered as in the source files."""
    if not partition_by:
        return rows
    return with_settings(
        rows, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
    )


def write_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    folders: Sequence[str] | None = None,
    mode: Literal["whole", "partitions", "append"] = "whole",
    compression: str | None = None,
) -> WriteResult:
    """Write ``rows`` to ``path`` without repartitioning, and return the row count and partitions.

    ``mode`` selects a full overwrite (``whole``), a dynamic partition overwrite (``partitions``)
    or ``append``. Output directories are partitioned by ``folders`` if given, otherwise by
    ``partition_by``. ``compression`` defaults to the session's codec.

    Metrics are observed in the final stage of the write, where Spark counts each task once
    regardless of retries.
    """
    partition_exprs = ", ".join(f"string({quoted(name)})" for name in partition_by)
    is_final_layout = folders is None and partition_by
    observation = Observation()
    settings = WRITE_SETTINGS | (
        _partition_size_settings(rows.sparkSession) if is_final_layout else {}
    )
    observed_df = with_settings(rows, settings).observe(
        observation,
        F.count("*").alias("rows"),
        F.collect_set(F.expr(f"CAST(array({partition_exprs}) AS array<string>)")).alias(
            "partitions"
        ),
    )
    # Use a writer option to scope the mode to this write, since the session config is shared.
    overwrite_mode = "dynamic" if mode == "partitions" else "static"
    observed_df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path,
        mode="append" if mode == "append" else "overwrite",
        partitionBy=list(partition_by if folders is None else folders),
        compression=compression,
    )
    return WriteResult(**observation.get)


def _partition_size_settings(spark: SparkSession) -> dict[str, str]:
    file_size = spark.conf.get(FILE_SIZE_SETTING, _DEFAULT_FILE_SIZE)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size,
        # Per-file overhead dominates for small partitions, so avoid coalescing many into one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
    }
