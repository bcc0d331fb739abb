"""Source-to-target comparison: change detection, merge previews and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.events import DELIVERY_ORDER, EVENT_VALUE_COLUMNS
from cupel.functions.columns import (
    concat_matching_names,
    pack_columns,
    quoted,
    build_join_condition,
)
from cupel.functions.numbers import GRAND_TOTAL_TYPE, zero_if_null
from cupel.operators.dedup import get_latest_valid_events, outranks
from cupel.operators.summary import SUMMARY_KEY, daily_summary


def join_source_target(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    null_keys: bool = True,
) -> DataFrame:
    """Full outer join on ``keys``, packing ``columns`` into ``source`` and ``target`` structs.

    A struct is null if the key is missing from that side. Keys must be unique on both sides.
    """
    left_df = source_df.select(
        *map(quoted, keys), pack_columns(columns).alias("source")
    ).alias("new")
    right_df = target_df.select(
        *map(quoted, keys), pack_columns(columns).alias("target")
    ).alias("old")
    key_cols = [
        F.coalesce(f"new.{quoted(name)}", f"old.{quoted(name)}").alias(name)
        for name in keys
    ]
    join_condition = build_join_condition("new", "old", keys, null_keys=null_keys)
    return left_df.join(right_df, join_condition, "full").select(
        *key_cols, "source", "target"
    )


def classify_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return each key with its source ``compare_cols`` and its change type for an upsert.

    ``change_type`` is ``insert``, ``update``, ``unchanged``, or ``retained`` for a target-only
    key. A key that is duplicated in the target is an update even if the values match.
    """
    deduped_target_df = target_df.groupBy(*map(quoted, keys)).agg(
        F.max(pack_columns(compare_cols)).alias("row"), F.count("*").alias("_copies")
    )
    joined_df = join_source_target(
        source_df.withColumn("_copies", F.lit(1).cast("bigint")),
        deduped_target_df.select(*map(quoted, keys), "row.*", "_copies"),
        keys,
        [*compare_cols, "_copies"],
    )
    change_type = (
        F.when(F.col("target").isNull(), "insert")
        .when(F.col("source").isNull(), "retained")
        .when(F.col("source") == F.col("target"), "unchanged")
        .otherwise("update")
    )
    source_cols = [f"source.{quoted(name)}" for name in compare_cols]
    return joined_df.select(
        *map(quoted, keys), *source_cols, change_type.alias("change_type")
    )


def classify_merge_actions(deliveries_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return each event's merge action and changed columns, without running the merge."""
    changed_columns = concat_matching_names(
        {name: _column_differs(name) for name in EVENT_VALUE_COLUMNS}
    )
    is_matched = F.col("source").isNotNull() & F.col("target").isNotNull()
    action = (
        F.when(F.col("target").isNull(), "insert")
        .when(F.col("source").isNull(), "target_only")
        .when(F.col("changed_columns") == "", "unchanged")
        .when(outranks("source", "target"), "update")
        .otherwise("stale")
    )
    return (
        _join_deliveries_to_silver(deliveries_df, silver_df)
        .withColumn("changed_columns", F.when(is_matched, changed_columns))
        .select("event_id", action.alias("merge_action"), "changed_columns")
    )


def compute_partition_impact(
    deliveries_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Count the rows a merge would insert, replace or move in each Silver date partition."""
    old_date = F.to_date("target.event_time")
    new_date = F.to_date("source.event_time")

    def build_effect(partition_date: Column, effect: str) -> Column:
        return F.struct(partition_date.alias("date"), F.lit(effect).alias("effect"))

    def count_effects(*effects: str) -> Column:
        return F.count_if(F.col("effect").isin(*effects))

    effects = (
        F.when(F.col("target").isNull(), F.array(build_effect(new_date, "inserted")))
        .when(
            F.col("source").isNull() | ~outranks("source", "target"),
            F.array(build_effect(old_date, "kept")),
        )
        .when(old_date == new_date, F.array(build_effect(old_date, "replaced")))
        .otherwise(
            F.array(
                build_effect(old_date, "moved_out"), build_effect(new_date, "moved_in")
            )
        )
    )
    changes = ("inserted", "replaced", "moved_in", "moved_out")
    return (
        _join_deliveries_to_silver(deliveries_df, silver_df)
        .select(F.inline(effects))
        .groupBy("date")
        .agg(
            count_effects("kept", "replaced", "moved_out").alias("rows_before"),
            *[count_effects(change).alias(change) for change in changes],
            count_effects("kept", "replaced", "moved_in", "inserted").alias(
                "rows_after"
            ),
            (count_effects(*changes) > 0).alias("is_touched"),
        )
    )


def reconcile_summary(gold_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compare Gold metrics with those recomputed from Silver, with a status per date and type."""
    actual_df = gold_df.groupBy(*SUMMARY_KEY).agg(
        F.count("*").alias("rows"),
        F.sum("event_count").alias("count"),
        F.sum("unique_users").alias("users"),
        F.sum("total_amount").cast(GRAND_TOTAL_TYPE).alias("amount"),
    )
    expected_df = daily_summary(silver_df).select(
        *SUMMARY_KEY,
        F.lit(1).cast("bigint").alias("rows"),
        F.col("event_count").alias("count"),
        F.col("unique_users").alias("users"),
        F.col("total_amount").cast(GRAND_TOTAL_TYPE).alias("amount"),
    )
    metrics = ("count", "users", "amount")
    status = (
        F.when(F.col("target").isNull(), "missing_in_gold")
        .when(F.col("source").isNull(), "missing_in_silver")
        .when(F.col("target.rows") > 1, "repeated_in_gold")
        .when(F.col("source") != F.col("target"), "differs")
        .otherwise("equal")
    )
    return join_source_target(
        expected_df, actual_df, SUMMARY_KEY, ["rows", *metrics]
    ).select(
        *SUMMARY_KEY,
        status.alias("status"),
        zero_if_null("target.rows").alias("gold_rows"),
        *[
            F.col(f"{side}.{metric}").alias(f"{layer}_{metric}")
            for metric in metrics
            for layer, side in (("gold", "target"), ("silver", "source"))
        ],
    )


def _join_deliveries_to_silver(
    deliveries_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    source_df = get_latest_valid_events(deliveries_df)
    return join_source_target(
        source_df, silver_df, ["event_id"], DELIVERY_ORDER, null_keys=False
    )


def _column_differs(name: str) -> Column:
    return ~F.col(f"source.{name}").eqNullSafe(F.col(f"target.{name}"))
