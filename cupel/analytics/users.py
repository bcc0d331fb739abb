"""Active user counts, cohort retention and device-based identity resolution.

Events are aggregated to one row per user and day or week before any window function runs, so
even a shared account with a third of all events does not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.numbers import zero_if_null, safe_divide
from cupel.operators.graph import connected_components
from cupel.operators.revenue import is_revenue
from cupel.operators.running import count_rolling_distinct
from cupel.operators.skew import join_lookup
from cupel.scratch import materialize

ACTIVITY_WINDOWS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def count_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active user counts and new users per day with activity."""
    activity = events.withColumn("day", F.unix_date(F.to_date("event_time")))
    counts = count_rolling_distinct(
        activity, [], "day", "user_id", ACTIVITY_WINDOWS, new_as="new_users"
    )
    return counts.filter("active_1d > 0").select(
        F.date_from_unix_date("day").alias("event_date"), *ACTIVITY_WINDOWS, "new_users"
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue per cohort, defined by a user's first active week."""
    cohort_activity = (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.trunc("event_time", "week").alias("week"))
        .agg(
            zero_if_null(F.sum(F.when(is_revenue(), F.col("amount")))).alias("revenue")
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count("*").alias("active_users"), F.sum("revenue").alias("net_revenue"))
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    cohort_size = F.first("active_users").over(cohort_window)
    return cohort_activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        safe_divide(F.col("active_users"), cohort_size).alias("retention"),
        "net_revenue",
        F.sum("net_revenue").over(cohort_window).alias("cumulative_revenue"),
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group users connected through shared devices, using the smallest user id as the group id.

    Each user is linked only to the smallest user id on the device. This gives the same connected
    components as linking all pairs, with only one edge per user even on a public kiosk.
    """
    user_devices = materialize(
        events.filter(F.col("user_id").isNotNull())
        .select("user_id", F.nullif("device_id", F.lit("")).alias("device_id"))
        .distinct()
    )
    valid_pairs = user_devices.filter(F.col("device_id").isNotNull())
    min_user_ids = valid_pairs.groupBy("device_id").agg(F.min("user_id").alias("other"))
    edges = join_lookup(valid_pairs, min_user_ids, ["device_id"]).selectExpr(
        "user_id AS node", "other"
    )

    non_roots = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_roots.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("user_id", F.col("group_id"))
    memberships = join_lookup(non_roots, group_sizes, ["group_id"]).unionByName(roots)
    return (
        user_devices.groupBy("user_id")
        .agg(F.count("device_id").alias("device_count"))
        .join(memberships, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            "device_count",
        )
    )
