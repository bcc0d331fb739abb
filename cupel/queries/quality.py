"""Validation, quarantine and data quality queries for the Bronze and Silver layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.audits import constraints, deliveries
from cupel.events import (
    DELIVERY_COLUMNS,
    EVENT_COLUMNS,
    EVENT_COLUMN_TYPES,
    LOAD_ID,
    REQUIRED_COLUMNS,
)
from cupel.functions.periods import resolve_run_time
from cupel.operators.dedup import get_latest_valid_events
from cupel.operators.enrich import to_bronze, cast_columns
from cupel.operators.validation import is_valid
from cupel.plans import quarantine, records, silver
from cupel.plans.imports import import_bronze
from cupel.queries import sql_parts as sql
from cupel.queries.workspace import create_lakehouse, lakehouse_from_bronze
from cupel.sources.tables import read_export


def silver_cast_columns(
    spark: SparkSession, data_dir: str, types: Mapping[str, str] = EVENT_COLUMN_TYPES
) -> DataFrame:
    """Cast the legacy table's string columns and report each row's failed casts and validity."""
    legacy_df = read_export(spark, data_dir, "legacy_events").select(*EVENT_COLUMNS)
    return cast_columns(legacy_df, types, "failed_columns").withColumn(
        "is_valid", is_valid()
    )


CAST_EVENTS_SQL = f"""
    SELECT {sql.EVENT}, failed_columns, {sql.IS_VALID} AS is_valid FROM {sql.TYPED_LEGACY}
"""


def invalid_row_quarantine(
    spark: SparkSession, data_dir: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Split Bronze into valid and invalid rows, and return the quarantined invalid rows."""
    split = quarantine.split_invalid_rows(
        lakehouse_from_bronze(spark, data_dir), required
    )
    return split.quarantine.read().select(*DELIVERY_COLUMNS, "missing_fields")


INVALID_ROWS_SQL = f"""
    SELECT {sql.DELIVERY},
        {sql.concat_matching_names({name: f"{name} IS NULL" for name in ("event_id", "event_time")})}
        AS missing_fields
    FROM bronze_events WHERE NOT ({sql.IS_VALID})
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message feed, then replay events quarantined only for a non-ISO timestamp."""
    lake = create_lakehouse(spark)
    messages_df = read_export(spark, data_dir, "raw_events")
    source_df = messages_df.withColumnRenamed("source_file", "_source_file")
    import_bronze(lake, to_bronze(source_df, resolve_run_time()))
    silver.transform(lake, silver.MESSAGE_RULES)
    quarantine.quarantine_invalid_rows(lake)
    recovered_df = quarantine.replay_quarantined_events(lake, silver.MESSAGE_RULES)
    return recovered_df.select(
        *EVENT_COLUMNS, "time_form", F.col("_source_file").alias("source_file")
    )


_RECOVERABLE_EVENTS = rf"""(
    SELECT event_id, user_id, event_type, amount, source_file, delivered_at,
        trim(event_time) AS text,
        CASE WHEN text SIMILAR TO '\d{{10}}' THEN 'epoch_seconds'
            WHEN text SIMILAR TO '\d{{13}}' THEN 'epoch_millis'
            WHEN text SIMILAR TO '\d\d/\d\d/\d{{4}} \d\d:\d\d' THEN 'day_first' END AS time_form,
        timezone('UTC', CASE time_form
            WHEN 'epoch_seconds' THEN epoch_ms(try_cast(text AS BIGINT) * 1000)
            WHEN 'epoch_millis' THEN epoch_ms(try_cast(text AS BIGINT))
            WHEN 'day_first' THEN try_strptime(text, '%d/%m/%Y %H:%M') END) AS event_time
    FROM raw_events ANTI JOIN (
        SELECT event_id FROM raw_events WHERE {sql.try_cast_timestamp("event_time")} IS NOT NULL
    ) USING (event_id)
)"""

RECOVERED_EVENTS_SQL = f"""
    SELECT {sql.EVENT}, time_form, source_file FROM {sql.latest_valid_deliveries(_RECOVERABLE_EVENTS, rank=sql.MESSAGE_ORDER_COLUMNS)}
"""


def quality_metric_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data quality metrics for each ingestion run."""
    return (
        records.append_quality_metrics(lakehouse_from_bronze(spark, data_dir))
        .read()
        .drop(LOAD_ID)
    )


QUALITY_BY_RUN_SQL = f"""
    SELECT _ingested_at, 'data_quality' AS metric, 'events' AS table_name, count(*) AS total,
        count(*) FILTER (NOT ({sql.IS_VALID})) AS invalid, {sql.PERCENT_VALID} AS pct_valid
    FROM bronze_events GROUP BY _ingested_at
"""


def silver_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all violations in Silver of the constraints that the revenue mart relies on."""
    return constraints.find_violations(read_export(spark, data_dir, "silver_events"))


_VIOLATION_PREDICATES = {
    "missing_type": "coalesce(event_type, '') = ''",
    "misspelt_type": f"""NOT {sql.IS_REVENUE} AND event_type SIMILAR TO '[ -~]*'
        AND lower(trim(event_type)) IN ('purchase', 'refund', 'subscription')""",
    "missing_amount": f"{sql.IS_REVENUE} AND amount IS NULL",
    "missing_user": f"{sql.IS_REVENUE} AND user_id IS NULL",
    "wrong_sign": f"{sql.IS_REVENUE} AND if(event_type = 'refund', amount > 0, amount < 0)",
    "future_time": "event_time > _ingested_at",
    "unknown_parent": "parent_event_id NOT IN (SELECT event_id FROM silver_events)",
}

VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT event_id, '{rule}' AS rule_name, {sql.utc_date()} AS event_date, event_type, amount
    FROM silver_events WHERE {condition}"""
    for rule, condition in _VIOLATION_PREDICATES.items()
)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null count, distinct count and top value frequency per ingestion date and column."""
    return deliveries.profile_columns(read_export(spark, data_dir, "bronze_events"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT ingest_date, '{name}' AS column_name, sum(n)::BIGINT AS row_count,
        sum(if(value IS NULL, n, 0))::BIGINT AS null_count, count(value) AS distinct_count,
        max(if(value IS NULL, 0, n)) AS top_count
    FROM (
        SELECT {sql.utc_date("_ingested_at")} AS ingest_date, {name} AS value, count(*) AS n
        FROM bronze_events GROUP BY ALL
    ) GROUP BY ingest_date
    """ for name in deliveries.PROFILED_COLUMNS)


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once and count their distinct versions."""
    return deliveries.find_duplicate_deliveries(
        read_export(spark, data_dir, "bronze_events")
    )


REPEATED_DELIVERIES_SQL = f"""
    SELECT event_id, count(*) AS deliveries, count(DISTINCT _ingested_at) AS runs,
        count(DISTINCT _source_file) AS files, count(DISTINCT version) AS versions,
        min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
        count(DISTINCT version) FILTER (is_latest) > 1 AS tied_conflict
    FROM (
        SELECT *, to_json((event_time, user_id, event_type, amount)) AS version,
            _ingested_at = max(_ingested_at) OVER (PARTITION BY event_id) AS is_latest
        FROM bronze_events WHERE {sql.IS_VALID}
    ) GROUP BY event_id HAVING deliveries > 1
"""


def lookalike_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that survive deduplication because their IDs differ in case or padding."""
    return deliveries.find_near_duplicate_ids(
        get_latest_valid_events(read_export(spark, data_dir, "bronze_events"))
    )


LOOKALIKE_IDS_SQL = f"""
    SELECT tidy_id, count(*) + 1 AS spellings,
        coalesce(sum(amount) FILTER ({sql.IS_REVENUE}), 0)::DECIMAL(28, 2) AS surplus_revenue
    FROM (
        SELECT *, translate(trim(event_id), '{ascii_uppercase}', '{ascii_lowercase}') AS tidy_id
        FROM {sql.latest_valid_deliveries()}
        QUALIFY row_number() OVER (PARTITION BY tidy_id ORDER BY {sql.desc_nulls_last(sql.DELIVERY_ORDER_COLUMNS)}) > 1
    ) GROUP BY tidy_id
"""


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each source file that are invalid, superseded or retained in Silver."""
    return deliveries.compute_file_lineage(
        read_export(spark, data_dir, "bronze_events")
    )


FILE_LINEAGE_SQL = f"""
    SELECT _source_file, count(DISTINCT _ingested_at) AS loads, count(*) AS row_count,
        count(*) FILTER (NOT valid) AS invalid_rows,
        count(*) FILTER (valid AND place > 1) AS superseded_rows,
        count(*) FILTER (valid AND place = 1) AS kept_rows,
        (sum(amount) FILTER (valid AND place = 1))::DECIMAL(28, 2) AS kept_amount
    FROM (
        SELECT *, {sql.IS_VALID} AS valid, row_number() OVER (
            PARTITION BY event_id, valid ORDER BY {sql.desc_nulls_last(sql.DELIVERY_ORDER_COLUMNS)}) AS place
        FROM bronze_events
    ) GROUP BY _source_file
"""


def data_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from event time to Bronze ingestion, per ingestion date."""
    return deliveries.compute_freshness(read_export(spark, data_dir, "bronze_events"))


_FIRST_ARRIVALS = f"""(
    SELECT *, floor((epoch_us(_ingested_at) - epoch_us(event_time)) / 1e6)::BIGINT AS lag
    FROM bronze_events WHERE {sql.IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at, event_time DESC) = 1
)"""

FRESHNESS_SQL = f"""
    SELECT ingest_date, count(*) AS event_count, count(*) FILTER (lag < 0) AS future_events,
        count(*) FILTER (lag BETWEEN 0 AND 1800) AS within_30_min,
        count(*) FILTER (lag BETWEEN 0 AND 14400) AS within_4_hours,
        count(*) FILTER (lag > 86400) AS late_events,
        min(lag) FILTER (place * 100 >= n * 50) AS p50_lag_seconds,
        min(lag) FILTER (place * 100 >= n * 95) AS p95_lag_seconds,
        max(lag) AS max_lag_seconds
    FROM (
        SELECT {sql.utc_date("_ingested_at")} AS ingest_date, lag,
            row_number() OVER (PARTITION BY ingest_date ORDER BY lag) AS place,
            count(*) OVER (PARTITION BY ingest_date) AS n
        FROM {_FIRST_ARRIVALS}
    ) GROUP BY ingest_date
"""


def event_date_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event date's cumulative completeness in Bronze by days of ingestion lag."""
    return deliveries.compute_completeness(
        read_export(spark, data_dir, "bronze_events")
    )


COMPLETENESS_SQL = f"""
    WITH arrivals AS (
        SELECT {sql.utc_date()} AS event_date,
            greatest({sql.utc_date("_ingested_at")} - event_date, 0)::INTEGER AS days_late
        FROM {_FIRST_ARRIVALS}
    )
    SELECT event_date, mark AS days_late, count(*) FILTER (days_late = mark) AS event_count,
        count(*) FILTER (days_late <= mark) AS events_so_far,
        events_so_far / count(*) AS completeness
    FROM (SELECT DISTINCT event_date, days_late AS mark FROM arrivals)
    JOIN arrivals USING (event_date) GROUP BY event_date, mark
"""
