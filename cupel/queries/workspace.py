"""Temporary lakehouses whose layers are initialized from exported tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from cupel.lakehouse import Lakehouse, TableNames
from cupel.scratch import new_scratch_path
from cupel.sources.tables import export_path


def create_lakehouse(
    spark: SparkSession, table_names: TableNames | None = None
) -> Lakehouse:
    """Create an empty lakehouse on shared storage, in an isolated environment."""
    env = f"run_{uuid4().hex[:12]}"
    return Lakehouse(
        spark, new_scratch_path(spark, "lakehouse"), env=env, names=table_names
    )


def lakehouse_from_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse that reads the exported Bronze table in place."""
    lake = create_lakehouse(spark)
    lake.bronze.link(export_path(data_dir, "bronze_events"))
    return lake


def lakehouse_from_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse that reads the exported Silver table in place."""
    lake = create_lakehouse(spark)
    lake.silver.link(export_path(data_dir, "silver_events"))
    return lake


def lakehouse_from_gold(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse that reads the exported Gold table in place."""
    lake = create_lakehouse(spark)
    lake.gold.link(export_path(data_dir, "gold_event_summary"))
    return lake
