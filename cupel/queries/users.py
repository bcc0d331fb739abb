"""User analytics queries over the Silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import users
from cupel.analytics.sessions import sessionize
from cupel.operators.summary import summary_rollup
from cupel.queries import sql_parts as sql
from cupel.sources.tables import read_export


def event_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the Gold metrics by day, week, month and all time, with exact distinct user counts."""
    return summary_rollup(read_export(spark, data_dir, "silver_events"))


SUMMARY_ROLLUP_SQL = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, {"NULL" if grain == "all" else sql.period_start(grain)} AS period_start,
        {all_types} AS all_types, {"NULL" if all_types else "event_type"} AS event_type,
        {sql.METRICS}
    FROM silver_events GROUP BY 1, 2, 3, 4
    """ for grain in ("day", "week", "month", "all") for all_types in (False, True))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over rolling 1-, 7- and 30-day windows."""
    return users.count_active_users(read_export(spark, data_dir, "silver_events"))


ACTIVE_USERS_SQL = f"""
    WITH visits AS (
        SELECT DISTINCT user_id, {sql.utc_date()} AS day,
            min(day) OVER (PARTITION BY user_id) AS first_day
        FROM silver_events WHERE user_id IS NOT NULL
    )
    SELECT event_date, count(*) FILTER (day = event_date) AS active_1d,
        count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
        count(DISTINCT user_id) AS active_30d, count(*) FILTER (first_day = event_date) AS new_users
    FROM (SELECT DISTINCT day AS event_date FROM visits)
    JOIN visits ON day BETWEEN event_date - 29 AND event_date
    GROUP BY event_date
"""


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for weekly cohorts."""
    return users.compute_cohort_retention(read_export(spark, data_dir, "silver_events"))


COHORT_RETENTION_SQL = f"""
    WITH events AS (
        SELECT *, {sql.period_start("week")} AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM silver_events WHERE user_id IS NOT NULL
    ),
    sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM events GROUP BY 1),
    weeks AS (
        SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
            count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
            coalesce(sum(amount) FILTER ({sql.IS_REVENUE}), 0) AS net_revenue
        FROM events JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
    )
    SELECT *,
        sum(net_revenue) OVER (PARTITION BY cohort_week ORDER BY weeks_since) AS cumulative_revenue
    FROM weeks
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events and report each session's purchases and view-to-purchase funnel depth."""
    return sessionize(read_export(spark, data_dir, "silver_events"))


SESSIONS_SQL = """
    WITH gaps AS (
        SELECT *, epoch_us(event_time)
            - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS idle
        FROM silver_events WHERE user_id IS NOT NULL
    ),
    numbered AS (
        SELECT *, count(*) FILTER (idle > 1800000000)
            OVER (PARTITION BY user_id ORDER BY event_time) AS session
        FROM gaps
    ),
    viewed AS (
        SELECT *, min(event_time) FILTER (event_type = 'view')
            OVER (PARTITION BY user_id, session) AS first_view
        FROM numbered
    ),
    carted AS (
        SELECT *, min(event_time) FILTER (event_type = 'add_to_cart' AND event_time > first_view)
            OVER (PARTITION BY user_id, session) AS first_cart
        FROM viewed
    )
    SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
        count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
        coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2)
            AS purchase_revenue,
        max(CASE WHEN event_type = 'purchase' AND event_time > first_cart THEN 3
            WHEN first_cart IS NOT NULL THEN 2 WHEN first_view IS NOT NULL THEN 1 ELSE 0 END
        ) AS funnel_depth
    FROM carted GROUP BY user_id, session
"""


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping users connected through shared devices."""
    return users.resolve_identities(read_export(spark, data_dir, "silver_events"))
