"""Revenue by calendar day, by month, by payer and by subscriber."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.events import REVENUE_TYPES, START_DATE
from cupel.functions.numbers import (
    GRAND_TOTAL_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    safe_divide,
)
from cupel.functions.periods import instant
from cupel.operators.revenue import is_revenue, filter_payer_events
from cupel.operators.running import count_rolling_distinct


def compute_daily_revenue(
    events: DataFrame, start_date: date = START_DATE
) -> DataFrame:
    """Compute daily revenue per type from ``start_date`` to the last ingest, including empty days.

    Rolling metrics cover seven calendar days, looking back before ``start_date``, and count
    distinct payers.
    """
    lookback_start = start_date - timedelta(6)
    in_range = F.col("event_time") >= instant(
        datetime.combine(lookback_start, time.min)
    )
    revenue = events.filter(is_revenue() & in_range)
    revenue = revenue.withColumn("day", F.unix_date(F.to_date("event_time")))
    keys = ["event_type", "day"]
    daily_totals = revenue.groupBy(*keys).agg(
        F.count("*").alias("count"), F.sum("amount").alias("amount")
    )
    payers = count_rolling_distinct(
        revenue, ["event_type"], "day", "user_id", {"payers": 7}
    )

    calendar = (
        events.agg(F.to_date(F.max("_ingested_at")).alias("last"))
        .filter(F.col("last") >= start_date)
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.unix_date(F.lit(lookback_start)), F.unix_date("last"))
            ),
        )
        .withColumn("event_type", F.explode(F.lit(list(REVENUE_TYPES))))
    )
    window_7d = (
        Window.partitionBy("event_type")
        .orderBy("day")
        .rowsBetween(-6, Window.currentRow)
    )
    return (
        calendar.join(daily_totals, keys, "left")
        .join(payers, keys, "left")
        .select(
            F.date_from_unix_date("day").alias("event_date"),
            "event_type",
            zero_if_null("count").alias("transaction_count"),
            zero_if_null("amount").cast(GRAND_TOTAL_TYPE).alias("total_revenue"),
            F.sum(zero_if_null("amount")).over(window_7d).alias("revenue_7d"),
            zero_if_null("payers").alias("paying_users_7d"),
        )
        .filter(F.col("event_date") >= start_date)
    )


def compute_monthly_close(events: DataFrame) -> DataFrame:
    """Compute monthly revenue by type, net revenue, distinct payers, refund rate and growth."""

    def sum_amount(event_type: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("event_type") == event_type, F.col("amount")))
        )

    monthly_totals = (
        events.filter(is_revenue())
        .groupBy(_month_start())
        .agg(
            sum_amount("purchase").alias("purchase_revenue"),
            sum_amount("subscription").alias("subscription_revenue"),
            sum_amount("refund").alias("refund_amount"),
            zero_if_null(F.sum("amount")).alias("net_revenue"),
            F.count_distinct("user_id").alias("paying_users"),
        )
    )
    # Copy each row into the next month's window partition to supply its prior-month value.
    exploded = monthly_totals.withColumn("ahead", F.explode(F.lit([0, 1])))
    month_window = Window.partitionBy(F.add_months("month_start", F.col("ahead")))
    prev_net = F.max(F.when(F.col("ahead") == 1, F.col("net_revenue"))).over(
        month_window
    )
    gross = F.col("purchase_revenue") + F.col("subscription_revenue")
    return (
        exploded.withColumn("refund_rate", safe_divide(-F.col("refund_amount"), gross))
        .withColumn(
            "net_growth", safe_divide(F.col("net_revenue") - prev_net, F.abs(prev_net))
        )
        .filter("ahead = 0")
        .drop("ahead")
    )


def rank_top_payers(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank each month's top payers by net revenue, with their share of total positive net revenue.

    Filtering directly on the rank lets each task shuffle only its local top N per month.
    """
    payers = (
        filter_payer_events(events)
        .filter(F.col("amount").isNotNull())
        .groupBy(_month_start(), "user_id")
        .agg(
            F.sum("amount").alias("net_revenue"),
            F.count("*").alias("transaction_count"),
        )
        .filter("net_revenue > 0")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("net_revenue"), "user_id"
    )
    totals = payers.groupBy("month_start").agg(
        F.sum("net_revenue").alias("month_total")
    )
    return (
        payers.withColumn("user_rank", F.row_number().over(rank_window))
        .filter(F.col("user_rank") <= top_n)
        .join(totals, "month_start")
        .select(
            "month_start",
            "user_rank",
            "user_id",
            "net_revenue",
            "transaction_count",
            safe_divide(F.col("net_revenue"), F.col("month_total")).alias(
                "revenue_share"
            ),
        )
    )


def compute_subscriber_movements(events: DataFrame) -> DataFrame:
    """Break down each month's subscription revenue change by movement (new, churned, etc.)."""
    active_months = (
        events.filter("event_type = 'subscription' AND user_id IS NOT NULL")
        .groupBy("user_id", _month_start())
        .agg(F.sum("amount").alias("revenue"))
        .filter("revenue > 0")
    )
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    month = F.col("month_start")
    revenue = F.col("revenue")
    last_active = F.lag(month).over(user_window)
    next_month = F.add_months(month, 1)
    prev_revenue = F.when(
        last_active == F.add_months(month, -1), F.lag(revenue).over(user_window)
    )
    movement = (
        F.when(last_active.isNull(), "new")
        .when(prev_revenue.isNull(), "returned")
        .when(revenue > prev_revenue, "expanded")
        .when(revenue < prev_revenue, "contracted")
        .otherwise("steady")
    )
    churns_next_month = ~F.lead(month).over(user_window).eqNullSafe(next_month)

    def build_movement(
        month_start: Column, movement_type: Column, change: Column
    ) -> Column:
        amount = change.cast(TOTAL_TYPE).alias("change")
        return F.struct(
            month_start.alias("month_start"), movement_type.alias("movement"), amount
        )

    movements = F.array(
        build_movement(month, movement, revenue - zero_if_null(prev_revenue)),
        F.when(
            churns_next_month, build_movement(next_month, F.lit("churned"), -revenue)
        ),
    )
    return (
        active_months.select(F.array_compact(movements).alias("moves"))
        .select(F.inline("moves"))
        .groupBy("month_start", "movement")
        .agg(F.count("*").alias("user_count"), F.sum("change").alias("revenue_change"))
    )


def _month_start() -> Column:
    return F.trunc("event_time", "month").alias("month_start")
