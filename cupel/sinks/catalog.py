"""Catalog operations that keep table metadata in sync with the data files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from cupel.functions.columns import quoted, sql_text

# Table property recording the last write whose columns and partitions were synced to the catalog.
_WRITE_NUMBER_PROPERTY = "cupel.write"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_text(location)}")


def declare_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: str,
    partition_by: Sequence[str],
) -> None:
    """Create or replace an external table, preserving its properties and recovering its partitions.

    The table uses a staging name until all partitions are registered. Otherwise a concurrent
    reader could find it empty and mark it as processed. Dropping an external table deletes no files.
    """
    staging_table = f"{name}_{uuid4().hex[:8]}"
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {staging_table} ({schema}) USING parquet {partition_clause} LOCATION {sql_text(location)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(staging_table)
    _set_properties(spark, staging_table, _get_properties(spark, name))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def register_external_table(spark: SparkSession, name: str, location: str) -> None:
    """Register an external table, inferring its schema and partitions from its files."""
    spark.catalog.createTable(name, path=location, source="parquet")
    if "PARTITIONED BY" in spark.sql(f"SHOW CREATE TABLE {name}").collect()[0][0]:
        spark.catalog.recoverPartitions(name)


def get_write_number(spark: SparkSession, name: str) -> int:
    """Return the number of the table's last write synced to the catalog, or 0 if there is none."""
    return int(_get_properties(spark, name).get(_WRITE_NUMBER_PROPERTY, 0))


def set_write_number(spark: SparkSession, name: str, number: int) -> None:
    """Record that the table's writes up to ``number`` have been synced to the catalog."""
    _set_properties(spark, name, {_WRITE_NUMBER_PROPERTY: str(number)})


def add_columns(spark: SparkSession, name: str, columns: Iterable[StructField]) -> None:
    """Add any of ``columns`` that are missing from the table schema."""
    if missing := [
        column for column in columns if column.name not in spark.table(name).columns
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(missing).toDDL()})")


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Add and drop catalog partitions to match the table's directory."""
    spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def add_partitions(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    partitions: Iterable[Sequence[str | None]],
) -> None:
    """Register newly written partitions and refresh the table so that readers see them."""
    specs = " ".join(
        f"PARTITION ({_format_partition_spec(partition_by, values)})"
        for values in partitions
    )
    if specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(name)


def drop_partition(
    spark: SparkSession,
    name: str,
    location: str,
    partition_by: Sequence[str],
    value: str | None,
) -> None:
    """Drop the top-level partition for ``value``, including its subpartitions.

    The partition is truncated first, or re-registering the table would restore its old rows.
    """
    leading_spec = _format_partition_spec(partition_by[:1], [value])
    matching_partitions = spark.sql(
        f"SHOW PARTITIONS {name} PARTITION ({leading_spec})"
    ).collect()
    if not matching_partitions:
        return
    schema = spark.table(name).schema
    if value is None:
        # Spark cannot reference the null partition in an INSERT statement.
        partition_path = f"{location}/{matching_partitions[0].partition.split('/')[0]}"
        spark.createDataFrame([], schema).write.parquet(
            partition_path, "overwrite", list(partition_by)
        )
    else:
        spec = ", ".join([leading_spec, *map(quoted, partition_by[1:])])
        nulls = ", ".join(["NULL"] * (len(schema) - 1))
        # A dynamic overwrite would delete nothing. Other threads may rely on that mode, so use a new session.
        isolated_session = spark.newSession()
        isolated_session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        isolated_session.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nulls} WHERE false"
        )
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({leading_spec})")


def _get_properties(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _set_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    if pairs := ", ".join(
        f"{sql_text(key)} = {sql_text(v)}" for key, v in properties.items()
    ):
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def _format_partition_spec(columns: Sequence[str], values: Sequence[str | None]) -> str:
    pairs = zip(columns, values, strict=True)
    return ", ".join(f"{quoted(column)} = {sql_text(value)}" for column, value in pairs)
