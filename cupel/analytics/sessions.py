"""Sessionization of user events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.numbers import TOTAL_TYPE, zero_if_null
from cupel.scratch import materialize


def sessionize(
    events: DataFrame, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per session, which ends when the user is idle for longer than ``timeout``.

    ``funnel_depth`` counts the steps view, add_to_cart and purchase taken in strict time order.

    A shared account may never go idle, so its session size is unbounded. To handle this skew,
    events are pre-aggregated into time buckets of length ``timeout``. A bucket cannot span two
    sessions, and the windows that merge buckets into sessions process one row per bucket.
    """
    timeout_micros = timeout // timedelta(microseconds=1)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = F.unix_micros("start") - F.unix_micros(F.lag("end").over(user_window))
    first_view = F.min("first_view").over(Window.partitionBy("user_id", "session"))
    buckets = (
        _aggregate_time_buckets(events, timeout_micros)
        .withColumn("opens", F.coalesce(idle_micros > timeout_micros, F.lit(True)))
        .withColumn("session", F.count_if("opens").over(user_window))
        .withColumn("viewed", first_view)
    )

    follows_view = F.col("first_cart") > F.col("viewed")
    cart_time = F.min(
        F.when(follows_view, F.col("first_cart")).otherwise(F.col("cart_after_view"))
    )
    funnel_depth = (
        F.when(F.max("last_purchase") > cart_time, 3)
        .when(cart_time.isNotNull(), 2)
        .when(F.min("viewed").isNotNull(), 1)
        .otherwise(0)
    )
    return (
        buckets.groupBy("user_id", "session")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("purchases").alias("purchase_count"),
            zero_if_null(F.sum("revenue")).cast(TOTAL_TYPE).alias("purchase_revenue"),
            funnel_depth.alias("funnel_depth"),
        )
        .drop("session")
    )


def _aggregate_time_buckets(events: DataFrame, bucket_micros: int) -> DataFrame:
    """Aggregate totals and funnel step timestamps per user and time bucket."""
    keys = ["user_id", "slot"]
    event_micros = F.unix_micros("event_time")
    bucketed = events.filter(F.col("user_id").isNotNull()).withColumn(
        "slot", event_micros - F.pmod(event_micros, F.lit(bucket_micros))
    )

    def when_type(event_type: str, column: str = "event_time") -> Column:
        return F.when(F.col("event_type") == event_type, F.col(column))

    # Get each bucket's first view and distinct cart times in one scan. Materialize them so that
    # adaptive query execution can split the skewed join when a bucket has many cart times.
    funnel_steps = materialize(
        bucketed.filter(F.col("event_type").isin("view", "add_to_cart"))
        .groupBy(*keys, when_type("add_to_cart").alias("cart"))
        .agg(F.min(when_type("view")).alias("view"))
    )
    carts, views = (
        funnel_steps.select(*keys, step).dropna(subset=step)
        for step in ("cart", "view")
    )
    carts_after_view = (
        carts.join(views, keys)
        .filter(F.col("cart") > F.col("view"))
        .groupBy(*keys)
        .agg(F.min("cart").alias("cart_after_view"))
    )
    totals = bucketed.groupBy(*keys).agg(
        F.min("event_time").alias("start"),
        F.max("event_time").alias("end"),
        F.count("*").alias("events"),
        F.count(when_type("purchase")).alias("purchases"),
        F.sum(when_type("purchase", "amount")).alias("revenue"),
        F.min(when_type("view")).alias("first_view"),
        F.min(when_type("add_to_cart")).alias("first_cart"),
        F.max(when_type("purchase")).alias("last_purchase"),
    )
    return totals.join(carts_after_view, keys, "left")
