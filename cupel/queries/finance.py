"""Finance reports on Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import finance, payments
from cupel.queries import sql_parts as sql
from cupel.sources.tables import read_export


def revenue_calendar_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling seven-calendar-day revenue and payer counts."""
    return finance.compute_daily_revenue(read_export(spark, data_dir, "silver_events"))


CALENDAR_REVENUE_SQL = f"""
    WITH days AS (
        SELECT unnest(generate_series(
            DATE '2024-01-01', {sql.utc_date("max(_ingested_at)")}, INTERVAL 1 DAY
        ))::DATE AS event_date
        FROM silver_events
    ),
    calendar AS (SELECT *, unnest(['purchase', 'refund', 'subscription']) AS kind FROM days),
    events AS (SELECT *, {sql.utc_date()} AS day FROM silver_events)
    SELECT event_date, kind AS event_type,
        count(*) FILTER (day = event_date) AS transaction_count,
        coalesce(sum(amount) FILTER (day = event_date), 0) AS total_revenue,
        coalesce(sum(amount), 0) AS revenue_7d, count(DISTINCT user_id) AS paying_users_7d
    FROM calendar LEFT JOIN events
        ON event_type = kind AND day BETWEEN event_date - 6 AND event_date
    GROUP BY event_date, kind
"""


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, refunds, payer counts and month-over-month growth."""
    return finance.compute_monthly_close(read_export(spark, data_dir, "silver_events"))


def _sum_amount_where(condition: str) -> str:
    return f"coalesce(sum(amount) FILTER ({condition}), 0)::DECIMAL(28, 2)"


MONTHLY_CLOSE_SQL = f"""
    WITH months AS (
        SELECT {sql.period_start("month")} AS month_start,
            {_sum_amount_where("event_type = 'purchase'")} AS purchase_revenue,
            {_sum_amount_where("event_type = 'subscription'")} AS subscription_revenue,
            {_sum_amount_where("event_type = 'refund'")} AS refund_amount,
            {_sum_amount_where("true")} AS net_revenue, count(DISTINCT user_id) AS paying_users
        FROM silver_events WHERE {sql.IS_REVENUE} GROUP BY 1
    )
    SELECT this.*,
        -this.refund_amount / nullif(this.purchase_revenue + this.subscription_revenue, 0)
            AS refund_rate,
        (this.net_revenue - before.net_revenue) / nullif(abs(before.net_revenue), 0) AS net_growth
    FROM months AS this LEFT JOIN months AS before
        ON before.month_start + INTERVAL 1 MONTH = this.month_start
"""


def top_paying_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by net revenue for each month."""
    return finance.rank_top_payers(read_export(spark, data_dir, "silver_events"))


TOP_PAYERS_SQL = f"""
    SELECT month_start,
        (row_number() OVER (PARTITION BY month_start ORDER BY net_revenue DESC, user_id))::INTEGER
            AS user_rank,
        user_id, net_revenue, transaction_count,
        net_revenue / sum(net_revenue) OVER (PARTITION BY month_start) AS revenue_share
    FROM (
        SELECT {sql.period_start("month")} AS month_start, user_id,
            sum(amount)::DECIMAL(28, 2) AS net_revenue, count(amount) AS transaction_count
        FROM silver_events WHERE user_id IS NOT NULL AND {sql.IS_REVENUE} GROUP BY ALL
    ) WHERE net_revenue > 0 QUALIFY user_rank <= 20
"""


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly change in subscription revenue by movement type."""
    return finance.compute_subscriber_movements(
        read_export(spark, data_dir, "silver_events")
    )


SUBSCRIBER_MOVEMENTS_SQL = f"""
    WITH active AS (
        SELECT user_id, {sql.period_start("month")} AS month_start, sum(amount) AS revenue
        FROM silver_events WHERE event_type = 'subscription' AND user_id IS NOT NULL
        GROUP BY ALL HAVING revenue > 0
    ),
    shifted AS (
        SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, revenue AS before
        FROM active
    ),
    firsts AS (SELECT user_id, min(month_start) AS first_month FROM active GROUP BY user_id)
    SELECT month_start,
        CASE WHEN revenue IS NULL THEN 'churned' WHEN month_start = first_month THEN 'new'
            WHEN before IS NULL THEN 'returned' WHEN revenue > before THEN 'expanded'
            WHEN revenue < before THEN 'contracted' ELSE 'steady' END AS movement,
        count(*) AS user_count, sum(coalesce(revenue, 0) - coalesce(before, 0)) AS revenue_change
    FROM active FULL JOIN shifted USING (user_id, month_start) JOIN firsts USING (user_id)
    GROUP BY 1, 2
"""


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the payment it reverses."""
    return payments.match_refunds(read_export(spark, data_dir, "silver_events"))


MATCHED_REFUNDS_SQL = f"""
    SELECT event_id, amount,
        CASE WHEN payment_id IS NULL THEN 'unmatched'
            WHEN refunded_so_far > payment_amount THEN 'over_refunded' ELSE 'matched' END AS status,
        payment_id, payment_date, payment_amount, refunded_so_far
    FROM (
        SELECT refund.event_id, refund.amount, payment.event_id AS payment_id,
            {sql.utc_date("payment.event_time")} AS payment_date, payment.amount AS payment_amount,
            CASE WHEN payment.event_id IS NOT NULL THEN -sum(coalesce(refund.amount, 0)) OVER (
                PARTITION BY payment.event_id ORDER BY refund.event_time, refund.event_id
            ) END::DECIMAL(28, 2) AS refunded_so_far
        FROM silver_events AS refund LEFT JOIN silver_events AS payment
            ON payment.event_id = refund.parent_event_id
            AND payment.event_type IN ('purchase', 'subscription')
        WHERE refund.event_type = 'refund'
    )
"""


def payment_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each renewal and refund to the root payment of its chain."""
    return payments.find_chain_roots(read_export(spark, data_dir, "silver_events"))


CHAIN_ROOTS_SQL = f"""
    WITH RECURSIVE descendants AS (
        SELECT event_id, if(parent_event_id IS NULL, 'complete', 'broken') AS ending,
            event_id AS root_event_id, {sql.utc_date()} AS root_date, 0::BIGINT AS depth
        FROM silver_events
        WHERE parent_event_id IS NULL OR parent_event_id NOT IN (SELECT event_id FROM silver_events)
        UNION ALL
        SELECT child.event_id, ending, root_event_id, root_date, depth + 1
        FROM descendants JOIN silver_events AS child ON child.parent_event_id = descendants.event_id
    )
    SELECT event_id, coalesce(ending, 'cycle') AS status, root_event_id, root_date, depth
    FROM silver_events LEFT JOIN descendants USING (event_id) WHERE parent_event_id IS NOT NULL
"""
