"""Link refunds and renewals to their original payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.events import PAYMENT_TYPES
from cupel.functions.numbers import TOTAL_TYPE
from cupel.operators.graph import resolve_link_chains
from cupel.operators.running import with_running_sum
from cupel.operators.skew import join_lookup


def match_refunds(events: DataFrame) -> DataFrame:
    """Join each refund to its payment and add the running total refunded for that payment.

    ``status`` is ``matched``, ``over_refunded``, or ``unmatched`` if there is no parent payment.
    """
    refunds = events.filter("event_type = 'refund'").select(
        "parent_event_id", "event_time", "event_id", "amount"
    )
    payment_cols = {
        "payment_id": F.col("event_id"),
        "payment_date": F.to_date("event_time"),
        "payment_amount": F.col("amount"),
    }
    payments = (
        events.filter(F.col("event_type").isin(*PAYMENT_TYPES))
        .withColumns(payment_cols)
        .select(F.col("event_id").alias("parent_event_id"), *payment_cols)
    )
    joined = with_running_sum(
        join_lookup(refunds, payments, ["parent_event_id"]),
        keys=["payment_id"],
        order_by=["event_time", "event_id"],
        value=-F.col("amount"),
        name="refunded",
    )

    is_matched = F.col("payment_id").isNotNull()
    status = (
        F.when(~is_matched, "unmatched")
        .when(F.col("refunded") > F.col("payment_amount"), "over_refunded")
        .otherwise("matched")
    )
    return joined.select(
        "event_id",
        "amount",
        status.alias("status"),
        *payment_cols,
        F.when(is_matched, F.col("refunded")).cast(TOTAL_TYPE).alias("refunded_so_far"),
    )


def find_chain_roots(events: DataFrame) -> DataFrame:
    """Find the root event and chain depth for each event that has a parent.

    A chain is ``complete`` if it ends at an event without a parent, ``broken`` if the next
    parent is missing, and a ``cycle`` if it never ends. Only events with a parent go through
    the iterative traversal; root events are joined once at the end.
    """
    event_date = F.to_date("event_time")
    has_parent = F.col("parent_event_id").isNotNull()
    edges = events.filter(has_parent).select(
        F.col("event_id").alias("node"),
        F.col("parent_event_id").alias("link"),
        F.struct("event_id", event_date.alias("day")).alias("label"),
    )
    roots = events.filter(~has_parent).select(
        F.col("event_id").alias("link"),
        event_date.alias("day"),
        F.lit(True).alias("is_origin"),
    )

    chains = resolve_link_chains(edges)
    is_complete = F.col("is_origin").isNotNull()
    acyclic = join_lookup(chains.filter("steps IS NOT NULL"), roots, ["link"]).select(
        F.col("node").alias("event_id"),
        F.when(is_complete, "complete").otherwise("broken").alias("status"),
        F.when(is_complete, F.col("link"))
        .otherwise(F.col("last.event_id"))
        .alias("root_event_id"),
        F.when(is_complete, F.col("day"))
        .otherwise(F.col("last.day"))
        .alias("root_date"),
        (F.col("steps") + is_complete.cast("bigint")).alias("depth"),
    )
    cyclic = chains.filter("steps IS NULL").selectExpr(
        "node AS event_id", "'cycle' AS status"
    )
    return acyclic.unionByName(cyclic, allowMissingColumns=True)
