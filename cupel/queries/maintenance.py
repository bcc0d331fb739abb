"""Table maintenance queries: overwrites, migration, clustering and scans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.audits.accounting import compute_control_totals
from cupel.audits.storage import compute_partition_sizes
from cupel.events import DELIVERY_COLUMNS
from cupel.plans import maintenance
from cupel.plans.imports import overwrite_partitioned_by_date
from cupel.plans.reports import compare_lookup_costs
from cupel.queries import sql_parts as sql
from cupel.queries.workspace import create_lakehouse
from cupel.sources.tables import between, read_export


def replace_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by date, overwrite it with Bronze and return control totals."""
    table = create_lakehouse(spark).bronze
    for export in ("silver_events", "bronze_events"):
        overwrite_partitioned_by_date(read_export(spark, data_dir, export), table)
    return compute_control_totals(table.read(), ["date"])


TOTALS_BY_DATE_SQL = f"""
    SELECT {sql.utc_date()} AS date, count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
        sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM bronze_events GROUP BY 1
"""


def legacy_table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the all-string legacy table and return control totals by old and new partition."""
    table = create_lakehouse(spark).beside_events("bronze", "migrated")
    maintenance.migrate_text_table(
        read_export(spark, data_dir, "legacy_events"), table, "load_day"
    )
    unique_users = F.count_distinct("user_id").alias("unique_users")
    lossy_rows = F.count_if(F.col("failed_columns") != "").alias("lossy_rows")
    return compute_control_totals(
        table.read(), ["load_day", "date"], unique_users, lossy_rows
    ).select(
        "load_day",
        "date",
        "row_count",
        "event_ids",
        "unique_users",
        "total_amount",
        "lossy_rows",
    )


MIGRATED_TOTALS_SQL = f"""
    SELECT load_day, {sql.utc_date()} AS date, count(*) AS row_count,
        count(DISTINCT event_id) AS event_ids, count(DISTINCT user_id) AS unique_users,
        sum(amount)::DECIMAL(28, 2) AS total_amount,
        count(*) FILTER (failed_columns <> '') AS lossy_rows
    FROM {sql.TYPED_LEGACY} GROUP BY 1, 2
"""


def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 27, 18, 30),
    end: datetime = datetime(2024, 3, 2),
) -> DataFrame:
    """Write Bronze partitioned by date and read an event time range with partition pruning."""
    table = create_lakehouse(spark).bronze
    overwrite_partitioned_by_date(read_export(spark, data_dir, "bronze_events"), table)
    return between(table.read(), start, end).select(*DELIVERY_COLUMNS, "date")


EVENTS_IN_RANGE_SQL = f"""
    SELECT {sql.DELIVERY}, {sql.utc_date()} AS date FROM bronze_events
    WHERE event_time >= '2024-02-27 18:30:00Z' AND event_time < '2024-03-02 00:00:00Z'
"""


def zorder_cluster(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("user_id", "event_time"),
    num_files: int | None = None,
) -> DataFrame:
    """Write Bronze in Z-order and return each row with the ``data_file`` that contains it."""
    table = maintenance.get_clustered_bronze_table(create_lakehouse(spark))
    maintenance.cluster_table(
        read_export(spark, data_dir, "bronze_events"), table, columns, num_files
    )
    return table.read().selectExpr(
        *DELIVERY_COLUMNS, "_metadata.file_name AS data_file"
    )


def partition_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze partitioned by date and report row, file and byte counts per partition."""
    table = create_lakehouse(spark).bronze
    overwrite_partitioned_by_date(read_export(spark, data_dir, "bronze_events"), table)
    return compute_partition_sizes(table.read(), "date")


def file_skipping_report(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("user_id", "event_time"),
) -> DataFrame:
    """Write date-partitioned and Z-ordered copies of Bronze and compare files read per lookup."""
    lake = create_lakehouse(spark)
    deliveries = read_export(spark, data_dir, "bronze_events")
    overwrite_partitioned_by_date(deliveries, lake.bronze)
    maintenance.cluster_table(
        deliveries, maintenance.get_clustered_bronze_table(lake), columns
    )
    return compare_lookup_costs(lake, columns)
