"""Queries that merge Bronze into existing Silver data, preview the merge and update Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.events import DELIVERY_COLUMNS
from cupel.functions.columns import build_join_condition
from cupel.functions.periods import instant, resolve_run_time
from cupel.operators import changes
from cupel.operators.dedup import get_latest_valid_events
from cupel.operators.summary import SUMMARY_KEY
from cupel.plans import gold, silver
from cupel.plans.imports import import_silver
from cupel.queries import sql_parts as sql
from cupel.queries.workspace import lakehouse_from_bronze, lakehouse_from_silver
from cupel.sources.tables import read_export


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into a stored copy of Silver."""
    lake = lakehouse_from_bronze(spark, data_dir)
    import_silver(lake, read_export(spark, data_dir, "silver_events"))
    silver.transform(lake)
    return lake.silver.read().select(*DELIVERY_COLUMNS, "date")


MERGED_EVENTS_SQL = f"SELECT *, {sql.utc_date()} AS date FROM {sql.MERGED_SILVER}"


def merge_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the action that the Bronze-to-Silver merge would take for each event."""
    return changes.classify_merge_actions(*_read_bronze_and_silver(spark, data_dir))


_CHANGED_VALUES = sql.concat_matching_names(
    {
        name: f"source.{name} IS DISTINCT FROM target.{name}"
        for name in ("event_time", "user_id", "event_type", "amount")
    }
)

MERGE_ACTIONS_SQL = f"""
    SELECT event_id,
        CASE WHEN target IS NULL THEN 'insert' WHEN source IS NULL THEN 'target_only'
            WHEN {_CHANGED_VALUES} = '' THEN 'unchanged' WHEN wins THEN 'update' ELSE 'stale'
        END AS merge_action,
        CASE WHEN source IS NOT NULL AND target IS NOT NULL THEN {_CHANGED_VALUES}
        END AS changed_columns
    FROM {sql.MERGE_PAIRS}
"""


def merge_partition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of the Bronze-to-Silver merge on each date partition."""
    return changes.compute_partition_impact(*_read_bronze_and_silver(spark, data_dir))


_PARTITION_MOVES = f"""(
    SELECT wins, {sql.utc_date("target.event_time")} AS before,
        CASE WHEN wins THEN {sql.utc_date("source.event_time")} ELSE before END AS after
    FROM {sql.MERGE_PAIRS}
)"""

PARTITION_IMPACT_SQL = f"""
    SELECT date,
        count(*) FILTER (before = date) AS rows_before,
        count(*) FILTER (before IS NULL) AS inserted,
        count(*) FILTER (wins AND before = after) AS replaced,
        count(*) FILTER (before <> date) AS moved_in,
        count(*) FILTER (after <> date) AS moved_out,
        count(*) FILTER (after = date) AS rows_after,
        bool_or(wins) AS is_touched
    FROM (SELECT *, unnest(list_distinct([before, after])) AS date FROM {_PARTITION_MOVES})
    GROUP BY date
"""


def gold_upsert_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold to reflect the Bronze-to-Silver merge, upserting only the changed rows."""
    lake = lakehouse_from_silver(spark, data_dir)
    gold.aggregate(lake)
    deliveries, existing = _read_bronze_and_silver(spark, data_dir)
    merged = get_latest_valid_events(
        existing.unionByName(deliveries, allowMissingColumns=True)
    )
    labels = gold.upsert_changed(lake, merged).alias("labels")
    stored = lake.gold.read().drop(gold.AUDIT_TIMESTAMP_COLUMN).alias("stored")
    labelled = stored.join(
        labels, build_join_condition("stored", "labels", SUMMARY_KEY), "left"
    )
    return labelled.select("stored.*", "change_type")


CHANGED_SUMMARY_SQL = f"""
    WITH before AS {sql.daily_summary_query("silver_events")}, after AS {sql.daily_summary_query(sql.MERGED_SILVER)}
    SELECT after.*, CASE WHEN before.event_date IS NULL THEN 'insert'
        WHEN before::VARCHAR = after::VARCHAR THEN 'unchanged' ELSE 'update' END AS change_type
    FROM after LEFT JOIN before ON before.event_date = after.event_date
        AND before.event_type IS NOT DISTINCT FROM after.event_type
    UNION ALL
    SELECT *, 'retained' FROM before ANTI JOIN after ON before.event_date = after.event_date
        AND before.event_type IS NOT DISTINCT FROM after.event_type
"""


def gold_refresh_affected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into Silver, then recompute Gold for only the affected dates."""
    lake = lakehouse_from_bronze(spark, data_dir)
    import_silver(lake, read_export(spark, data_dir, "silver_events"))
    gold.aggregate(lake)
    silver.transform(lake)
    refreshed_at = resolve_run_time()
    gold.refresh(lake, now=refreshed_at)
    is_refreshed = F.col(gold.AUDIT_TIMESTAMP_COLUMN) == instant(refreshed_at)
    return (
        lake.gold.read()
        .withColumn("refreshed", is_refreshed)
        .drop(gold.AUDIT_TIMESTAMP_COLUMN)
    )


REFRESHED_SUMMARY_SQL = f"""
    WITH affected AS (SELECT DISTINCT unnest([before, after]) AS date FROM {_PARTITION_MOVES} WHERE wins)
    SELECT *, EXISTS (FROM affected WHERE date = event_date) AS refreshed
    FROM {sql.daily_summary_query(sql.MERGED_SILVER)}
"""


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the existing Gold table against Silver."""
    return changes.reconcile_summary(
        read_export(spark, data_dir, "gold_event_summary"),
        read_export(spark, data_dir, "silver_events"),
    )


RECONCILIATION_SQL = f"""
    WITH gold AS (
        SELECT event_date, event_type, count(*) AS copies, sum(event_count)::BIGINT AS events,
            sum(unique_users)::BIGINT AS users, sum(total_amount) AS amount
        FROM gold_event_summary GROUP BY ALL
    )
    SELECT coalesce(gold.event_date, silver.event_date) AS event_date,
        coalesce(gold.event_type, silver.event_type) AS event_type,
        CASE WHEN copies IS NULL THEN 'missing_in_gold'
            WHEN event_count IS NULL THEN 'missing_in_silver'
            WHEN copies > 1 THEN 'repeated_in_gold'
            WHEN events = event_count AND users = unique_users
                AND amount IS NOT DISTINCT FROM total_amount THEN 'equal'
            ELSE 'differs' END AS status,
        coalesce(copies, 0) AS gold_rows, events AS gold_count, event_count AS silver_count,
        users AS gold_users, unique_users AS silver_users,
        amount AS gold_amount, total_amount::DECIMAL(38, 2) AS silver_amount
    FROM gold FULL JOIN {sql.daily_summary_query("silver_events")} AS silver
        ON gold.event_date = silver.event_date
        AND gold.event_type IS NOT DISTINCT FROM silver.event_type
"""


def _read_bronze_and_silver(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_export(spark, data_dir, "bronze_events"),
        read_export(spark, data_dir, "silver_events"),
    )
