"""Data quality constraints that Silver events must satisfy for the revenue mart to be correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.events import PAYMENT_TYPES, REVENUE_TYPES
from cupel.functions.conversion import normalize_text
from cupel.operators.revenue import is_revenue
from cupel.operators.skew import join_lookup


def row_rules() -> dict[str, Column]:
    """Map each row-level rule name to its violation condition. A null result is not a violation."""
    event_type = F.col("event_type")
    amount = F.col("amount")
    is_positive_refund = (event_type == "refund") & (amount > 0)
    return {
        "missing_type": event_type.isNull() | (event_type == ""),
        "misspelt_type": ~is_revenue()
        & normalize_text(event_type).isin(*REVENUE_TYPES),
        "missing_amount": is_revenue() & amount.isNull(),
        "missing_user": is_revenue() & F.col("user_id").isNull(),
        "wrong_sign": is_positive_refund
        | (event_type.isin(*PAYMENT_TYPES) & (amount < 0)),
        "future_time": F.col("event_time") > F.col("_ingested_at"),
    }


def find_violations(silver_df: DataFrame) -> DataFrame:
    """Return one row per event and violated rule, checking the row rules and ``unknown_parent``."""

    def select_violation_columns(events_df: DataFrame, rule_name: Column) -> DataFrame:
        event_date = F.to_date("event_time").alias("event_date")
        return events_df.select(
            "event_id", rule_name.alias("rule_name"), event_date, "event_type", "amount"
        )

    violated_rules = F.array(
        *[F.when(condition, name) for name, condition in row_rules().items()]
    )
    event_ids_df = silver_df.select(F.col("event_id").alias("parent_event_id"))
    children_df = silver_df.filter(F.col("parent_event_id").isNotNull()).select(
        "parent_event_id", "event_id", "event_time", "event_type", "amount"
    )
    orphans_df = join_lookup(
        children_df, event_ids_df, ["parent_event_id"], "left_anti"
    )
    return (
        select_violation_columns(silver_df, F.explode(violated_rules))
        .filter(F.col("rule_name").isNotNull())
        .union(select_violation_columns(orphans_df, F.lit("unknown_parent")))
    )
