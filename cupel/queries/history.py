"""Point-in-time queries, change history and rollbacks based on the append-only Bronze table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cupel.events import EVENT_VALUE_COLUMNS
from cupel.operators import history
from cupel.plans import records, silver
from cupel.queries import sql_parts as sql
from cupel.queries.workspace import lakehouse_from_bronze
from cupel.sources.tables import read_export

AS_OF_CUTOFF = datetime(2024, 3, 15)
WEEKLY_CUTOFFS = tuple(
    datetime(2024, 2, 19) + timedelta(weeks=week) for week in range(9)
)

_VALUE_COLUMNS = "event_time, user_id, event_type, amount"


def silver_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = AS_OF_CUTOFF
) -> DataFrame:
    """Return a snapshot of Silver as of the ingest time ``cutoff``."""
    return history.events_as_of(read_export(spark, data_dir, "bronze_events"), cutoff)


EVENTS_AS_OF_SQL = f"""
    SELECT {sql.DELIVERY} FROM {sql.latest_valid_deliveries(where="_ingested_at <= '2024-03-15 00:00:00Z'")}
"""


def gold_as_of_snapshots(
    spark: SparkSession, data_dir: str, cutoffs: Iterable[datetime] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Return a snapshot of Gold as of each ingest time in ``cutoffs``."""
    return history.summaries_as_of(
        read_export(spark, data_dir, "bronze_events"), cutoffs
    )


SUMMARIES_AS_OF_SQL = " UNION ALL ".join(
    f"SELECT TIMESTAMPTZ '{cutoff}Z' AS as_of, * FROM "
    + sql.daily_summary_query(
        sql.latest_valid_deliveries(where=f"_ingested_at <= '{cutoff}Z'")
    )
    for cutoff in WEEKLY_CUTOFFS
)


def silver_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: datetime = AS_OF_CUTOFF,
    until: datetime = datetime(2024, 4, 8),
) -> DataFrame:
    """Return the net changes to Silver between two ingest times."""
    return history.build_change_feed(
        read_export(spark, data_dir, "bronze_events"), since, until
    )


NET_CHANGES_SQL = f"""
    WITH before AS ({EVENTS_AS_OF_SQL}),
    after AS {sql.latest_valid_deliveries(where="_ingested_at <= '2024-04-08 00:00:00Z'")},
    changed AS (SELECT {sql.EVENT} FROM before EXCEPT SELECT {sql.EVENT} FROM after)
    SELECT event_id, 'insert' AS change_type, {_VALUE_COLUMNS}, _ingested_at
    FROM after ANTI JOIN before USING (event_id)
    UNION ALL SELECT event_id, 'update_before', {_VALUE_COLUMNS}, _ingested_at
    FROM before SEMI JOIN changed USING (event_id)
    UNION ALL SELECT event_id, 'update_after', {_VALUE_COLUMNS}, _ingested_at
    FROM after SEMI JOIN changed USING (event_id)
"""


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table with every event version and its validity interval."""
    return records.rebuild_version_history(
        lakehouse_from_bronze(spark, data_dir)
    ).read()


EVENT_VERSIONS_SQL = f"""
    WITH runs AS (
        SELECT *, to_json(({_VALUE_COLUMNS})) AS payload FROM bronze_events WHERE {sql.IS_VALID}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY event_id, _ingested_at ORDER BY {sql.desc_nulls_last(sql.DELIVERY_ORDER_COLUMNS)})
    ),
    versions AS (
        FROM runs QUALIFY payload IS DISTINCT FROM
            lag(payload) OVER (PARTITION BY event_id ORDER BY _ingested_at)
    )
    SELECT event_id, (row_number() OVER in_order)::INTEGER AS version_no, {_VALUE_COLUMNS},
        _ingested_at AS valid_from, lead(_ingested_at) OVER in_order AS valid_to,
        valid_to IS NULL AS is_current
    FROM versions WINDOW in_order AS (PARTITION BY event_id ORDER BY _ingested_at)
"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's originally reported revenue with its current value."""
    return history.compute_revenue_restatements(
        read_export(spark, data_dir, "bronze_events")
    )


RESTATED_REVENUE_SQL = f"""
    WITH valid AS (FROM bronze_events WHERE {sql.IS_VALID}),
    reports AS (SELECT DISTINCT event_id, {sql.utc_date()} AS report_date FROM valid),
    known_then AS (
        FROM reports JOIN valid USING (event_id)
        WHERE timezone('UTC', _ingested_at) <= report_date + INTERVAL 1 DAY
        QUALIFY 1 = row_number() OVER (
            PARTITION BY event_id, report_date ORDER BY {sql.desc_nulls_last(sql.DELIVERY_ORDER_COLUMNS)})
    ),
    counted AS (
        SELECT {_VALUE_COLUMNS}, true AS reported FROM known_then WHERE {sql.utc_date()} = report_date
        UNION ALL SELECT {_VALUE_COLUMNS}, false FROM {sql.latest_valid_deliveries()}
    )
    SELECT {sql.utc_date()} AS event_date, event_type,
        count(*) FILTER (reported) AS reported_count,
        count(*) FILTER (NOT reported) AS current_count,
        coalesce(sum(amount) FILTER (reported), 0)::DECIMAL(28, 2) AS reported_revenue,
        coalesce(sum(amount) FILTER (NOT reported), 0)::DECIMAL(28, 2) AS current_revenue,
        (current_revenue - reported_revenue)::DECIMAL(28, 2) AS revenue_change
    FROM counted WHERE {sql.IS_REVENUE} GROUP BY 1, 2
"""


def silver_rollback_loads(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 11),
    end: datetime = datetime(2024, 3, 18),
) -> DataFrame:
    """Build Silver, roll back loads ingested in ``[start, end)`` and return the affected events."""
    lake = lakehouse_from_bronze(spark, data_dir)
    silver.transform(lake)
    return silver.roll_back(lake, start, end).select(
        "event_id",
        "outcome",
        "withdrawn_ingested_at",
        *EVENT_VALUE_COLUMNS,
        "_ingested_at",
    )


_WITHDRAWN_PREDICATE = (
    "(_ingested_at >= '2024-03-11 00:00:00Z' AND _ingested_at < '2024-03-18 00:00:00Z')"
)

ROLLED_BACK_EVENTS_SQL = f"""
    WITH withdrawn AS (
        SELECT event_id, _ingested_at AS withdrawn_ingested_at FROM {sql.latest_valid_deliveries()} WHERE {_WITHDRAWN_PREDICATE}
    )
    SELECT event_id, if(event_time IS NULL, 'deleted', 'restored') AS outcome,
        withdrawn_ingested_at, {_VALUE_COLUMNS}, _ingested_at
    FROM withdrawn LEFT JOIN {sql.latest_valid_deliveries(where=f"NOT {_WITHDRAWN_PREDICATE}")} USING (event_id)
"""
