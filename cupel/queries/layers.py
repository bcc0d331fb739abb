"""Queries that build Silver, Gold, the staging view and the marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.config import Config
from cupel.events import DELIVERY_COLUMNS, START_DATE
from cupel.lakehouse import TableNames
from cupel.operators.dedup import get_latest_per_key
from cupel.plans import bronze, gold, marts, medallion, silver
from cupel.plans.imports import import_gold
from cupel.plans.reports import stage_counts
from cupel.plans.silver import SilverRules
from cupel.queries import sql_parts as sql
from cupel.queries.workspace import (
    create_lakehouse,
    lakehouse_from_bronze,
    lakehouse_from_gold,
    lakehouse_from_silver,
)
from cupel.sources.tables import export_path, read_export

APP_FEED = Config(
    feed={
        "format": "parquet",
        "name": "app",
        "columns": {"ts": "event_time", "value": "amount"},
    },
    tables=TableNames(events="app_events", summary="daily_app_summary"),
    # An export is split into files arbitrarily, so the file name is not used as a tiebreaker.
    silver=SilverRules(
        order_by=("_ingested_at", "event_time", "amount", "user_id", "event_type")
    ),
)

RECENCY_ORDER = (
    "event_time",
    "_ingested_at",
    "_source_file",
    "event_id",
    "amount",
    "event_type",
)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate Bronze into a new Silver table."""
    lake = lakehouse_from_bronze(spark, data_dir)
    silver.transform(lake)
    return lake.silver.read().select(*DELIVERY_COLUMNS, "date", "_silver_processed_at")


LATEST_VALID_EVENTS_SQL = f"SELECT {sql.DELIVERY}, {sql.utc_date()} AS date FROM {sql.latest_valid_deliveries()}"


def gold_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create Gold from Silver."""
    lake = lakehouse_from_silver(spark, data_dir)
    gold.aggregate(lake)
    return lake.gold.read()


DAILY_SUMMARY_SQL = f"SELECT * FROM {sql.daily_summary_query('silver_events')}"


def gold_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Silver and upsert the result into the existing Gold table."""
    lake = lakehouse_from_silver(spark, data_dir)
    import_gold(lake, read_export(spark, data_dir, "gold_event_summary"))
    gold.aggregate(lake)
    return lake.gold.read()


UPSERTED_SUMMARY_SQL = f"""
    WITH fresh AS {sql.daily_summary_query("silver_events")}
    SELECT * FROM fresh
    UNION ALL
    SELECT {sql.SUMMARY_COLUMNS} FROM gold_event_summary AS standing ANTI JOIN fresh
        ON fresh.event_date = standing.event_date
        AND fresh.event_type IS NOT DISTINCT FROM standing.event_type
"""


def gold_backfill_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 1, 31),
) -> DataFrame:
    """Backfill a date range in the existing Gold table from Silver."""
    lake = lakehouse_from_silver(spark, data_dir)
    import_gold(lake, read_export(spark, data_dir, "gold_event_summary"))
    gold.backfill(lake, first, last)
    return lake.gold.read().drop(gold.AUDIT_TIMESTAMP_COLUMN)


BACKFILLED_SUMMARY_SQL = f"""
    SELECT * FROM {sql.daily_summary_query("silver_events")}
    WHERE event_date BETWEEN '2024-01-01' AND '2024-01-31'
    UNION ALL
    SELECT {sql.SUMMARY_COLUMNS} FROM gold_event_summary
    WHERE event_date NOT BETWEEN '2024-01-01' AND '2024-01-31'
"""


def staging_events_view(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Create the staging view over Gold and read it."""
    return spark.table(
        marts.create_staging_view(lakehouse_from_gold(spark, data_dir), start_date)
    )


STAGED_SUMMARY_SQL = f"""
    SELECT {sql.SUMMARY_COLUMNS}, _gold_aggregated_at AS dbt_loaded_at
    FROM gold_event_summary WHERE event_date >= '2024-01-01'
"""


def daily_revenue_mart(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Build the finance mart from Gold."""
    lake = lakehouse_from_gold(spark, data_dir)
    marts.build_revenue_mart(lake, start_date)
    return lake.revenue.read()


REVENUE_FROM_GOLD_SQL = sql.revenue_mart_query("gold_event_summary")


def user_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart at user grain from Silver."""
    return marts.build_user_revenue_mart(lakehouse_from_silver(spark, data_dir)).read()


REVENUE_BY_USER_SQL = f"""
    WITH days AS (
        SELECT user_id, {sql.utc_date()} AS event_date, count(*) AS transaction_count,
            sum(amount) AS total_revenue
        FROM silver_events WHERE user_id IS NOT NULL AND {sql.IS_REVENUE} GROUP BY ALL
    )
    SELECT *,
        sum(total_revenue) OVER (so_far ROWS 6 PRECEDING) AS revenue_7d,
        sum(total_revenue) OVER (
            PARTITION BY user_id, date_trunc('month', event_date) ORDER BY event_date
        ) AS revenue_mtd,
        sum(total_revenue) OVER so_far AS revenue_lifetime
    FROM days WINDOW so_far AS (PARTITION BY user_id ORDER BY event_date)
"""


def rebuild_from_bronze(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Rebuild Silver, Gold and the mart from the full Bronze table and return the mart."""
    lake = lakehouse_from_bronze(spark, data_dir)
    medallion.rebuild(lake, start_date)
    return lake.revenue.read()


REVENUE_FROM_BRONZE_SQL = sql.revenue_mart_query(
    sql.daily_summary_query(sql.latest_valid_deliveries())
)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from Bronze and reconcile input and output row counts for each stage."""
    lake = lakehouse_from_bronze(spark, data_dir)
    medallion.rebuild(lake)
    return stage_counts(lake)


ROWS_BY_STAGE_SQL = f"""
    WITH silver AS {sql.latest_valid_deliveries()},
    gold AS {sql.daily_summary_query("silver")},
    staging AS (FROM gold WHERE event_date >= '2024-01-01'),
    stages(stage, rows_in, accepted, rows_out) AS (
        SELECT 'silver', count(*), count(*) FILTER ({sql.IS_VALID}), (SELECT count(*) FROM silver)
        FROM bronze_events
        UNION ALL SELECT 'gold', count(*), count(*), (SELECT count(*) FROM gold) FROM silver
        UNION ALL SELECT 'staging', (SELECT count(*) FROM gold), count(*), count(*) FROM staging
        UNION ALL SELECT 'mart', (SELECT count(*) FROM staging), count(*), count(*)
        FROM staging WHERE {sql.IS_REVENUE}
    )
    SELECT stage, rows_in, rows_in - accepted AS rows_rejected,
        accepted - rows_out AS rows_collapsed, rows_out
    FROM stages
"""


def mapped_feed_to_gold(
    spark: SparkSession, data_dir: str, config: Config = APP_FEED
) -> DataFrame:
    """Process a feed with different column names and types through Bronze, Silver and Gold."""
    lake = create_lakehouse(spark, config.tables)
    bronze.load_export(lake, config.feed_at(export_path(data_dir, "events")))
    silver.transform(lake, config.silver)
    gold.aggregate(lake)
    return lake.gold.read().drop(gold.AUDIT_TIMESTAMP_COLUMN)


_MAPPED_FEED = """(
    SELECT event_id::VARCHAR AS event_id, timezone('UTC', ts) AS event_time, user_id, event_type,
        try_cast(value::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM events
)"""

MAPPED_FEED_SUMMARY_SQL = "SELECT * FROM " + sql.daily_summary_query(
    sql.latest_valid_deliveries(
        _MAPPED_FEED, rank="event_time, amount, user_id, event_type"
    )
)


def latest_row_per_user(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    order_by: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return the latest Bronze row for each user, without filtering out invalid rows."""
    non_key_columns = [name for name in DELIVERY_COLUMNS if name != key]
    deliveries = read_export(spark, data_dir, "bronze_events").select(
        key, *non_key_columns
    )
    return get_latest_per_key(deliveries, [key], order_by)


LATEST_ROW_PER_USER_SQL = f"""
    SELECT user_id, event_id, event_time, event_type, amount, _ingested_at, _source_file
    FROM bronze_events
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY
        {sql.desc_nulls_last("event_time, _ingested_at, _source_file, event_id, amount, event_type")}
    )
"""
