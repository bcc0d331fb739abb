"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Use UTC for day boundaries and for timestamps without an offset.
    "spark.sql.session.timeZone": "UTC",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed partitions across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid listing every partition's files for unused statistics when registering a table.
    "spark.sql.hive.gatherFastStats": "false",
    # Share one class loader across cloned sessions to avoid recompiling generated code in each.
    "spark.sql.artifact.isolation.enabled": "false",
}

# These can only be set before Spark starts. A single run has more stages than the default codegen
# cache size of 100, and a streaming query reruns all of them in every micro-batch.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For the library's own writes. The default, INT96, has no statistics for data skipping on timestamps.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Clean up shuffle files once the result is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
WRITE_SETTINGS = PARQUET_SETTINGS | _SHUFFLE_CLEANUP


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session and return it."""
    # By default each listed path gets a task, which costs more to launch than to run.
    listing_parallelism = max(16, spark.sparkContext.defaultParallelism)
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_parallelism
    )
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def start_session(app_name: str) -> SparkSession:
    """Start a configured session with the Spark UI disabled, or configure the existing session."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting jobs that share the original."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, str(value))
    return cloned_session


def with_settings(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Rebind ``df`` to a session from ``clone_session``. Add observations to the result, not ``df``.

    Input file splits are still determined by the session that opened the files.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    df.select("*").createTempView(view_name)
    try:
        return clone_session(spark, settings).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)
