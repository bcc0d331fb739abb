"""Compute the reply order of messages in conversations of any length.

A message key is a struct that starts with ``conv_id`` and ``turn``. The keys of a short
conversation are ordered within a single row. A long conversation is never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.graph import resolve_link_chains
from cupel.scratch import materialize, materialize_with_metrics

# Maximum number of messages to order within a single row, where the cost is quadratic.
SHORT_CONVERSATION_THRESHOLD = 512

# Each message has three graph nodes: Euler tour entry, Euler tour exit and ancestor chain.
_ENTERING, _LEAVING, _CLIMBING = range(3)


def conversation_key() -> Column:
    """Return a null-safe ``conversation`` join key derived from ``message``."""
    return F.struct("message.conv_id").alias("conversation")


def with_reply_order(
    messages_df: DataFrame,
    scratch_dir: str,
    short_threshold: int = SHORT_CONVERSATION_THRESHOLD,
) -> DataFrame:
    """Add each message's ``parent``, ``depth`` and depth-first ``position``.

    ``messages_df`` must be materialized and unique on ``message``. ``answered`` is the earlier
    message it replies to in the same conversation; if null, the parent is the previous message.
    """
    keyed_df = messages_df.select("*", conversation_key())
    sizes_df = (
        keyed_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > short_threshold)
    )
    # Materialize so that adaptive query execution can split joins skewed by a huge conversation.
    long_keys_df, metrics = materialize_with_metrics(
        sizes_df.drop("count"), scratch_dir, conversations=F.count("*")
    )
    if not metrics["conversations"]:
        return _order_by_paths(messages_df)
    short_df, long_df = (
        keyed_df.join(long_keys_df, "conversation", how).drop("conversation")
        for how in ("anti", "semi")
    )
    return _order_by_paths(short_df).unionByName(
        _order_by_euler_tour(long_df, scratch_dir)
    )


def with_previous_message(
    messages_df: DataFrame, group_key: Column, output_col: str, scratch_dir: str
) -> DataFrame:
    """Add the previous ``message`` within each group as ``output_col``.

    Rows are range-partitioned into equal-sized chunks, even if they all share a turn. Each chunk
    gets one task and a boundary row holding the last message of the previous chunk. The ranges are
    sampled, so the chunks are materialized to keep them consistent across later steps.
    """
    n_partitions = int(
        messages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = messages_df.withColumn("group", group_key).repartitionByRange(
        "group", "message"
    )
    chunked_df = materialize(
        partitioned_df.withColumn("chunk", F.spark_partition_id()), scratch_dir
    )
    partition_cols = ["group", "chunk"]
    previous_chunk_max = F.lag(F.max("message")).over(
        Window.partitionBy("group").orderBy("chunk")
    )
    boundaries_df = chunked_df.groupBy(partition_cols).agg(
        previous_chunk_max.alias("message"), F.lit(True).alias("opens")
    )
    return (
        chunked_df.unionByName(
            boundaries_df.filter("message IS NOT NULL"), allowMissingColumns=True
        )
        .repartitionById(n_partitions, "chunk")
        .withColumn(
            output_col,
            F.lag("message").over(
                Window.partitionBy(partition_cols).orderBy("message")
            ),
        )
        .filter("opens IS NULL")
        .drop(*partition_cols, "opens")
    )


def _order_by_paths(messages_df: DataFrame) -> DataFrame:
    """Compute depth-first order by building and sorting each message's path from the root."""
    other_cols = [name for name in messages_df.columns if name != "message"]
    sorted_members = F.sort_array(
        F.collect_list(F.struct("message", *other_cols))
    ).alias("members")
    members = F.col("members")
    message_keys = F.col("names")

    def append_path(paths: Column, reply_to: Column) -> Column:
        index = F.size(paths)
        parent_index = (
            F.coalesce(F.array_position(message_keys, reply_to).cast("int"), index) - 1
        )
        parent_path = F.coalesce(F.get(paths, parent_index), F.array())
        return F.concat(paths, F.array(F.concat(parent_path, F.array(index))))

    def build_output_row(path: Column, position: Column) -> Column:
        return F.struct(
            F.get(members, F.element_at(path, -1)).alias("member"),
            F.get(message_keys, F.try_element_at(path, F.lit(-2))).alias("parent"),
            (F.size(path) - 1).cast("bigint").alias("depth"),
            position.cast("bigint").alias("position"),
        )

    paths = F.aggregate(
        members["answered"], F.array().cast("array<array<int>>"), append_path
    )
    return (
        messages_df.groupBy("message.conv_id")
        .agg(sorted_members)
        .withColumn("names", members["message"])
        .select(F.inline(F.transform(F.sort_array(paths), build_output_row)))
        .select("member.*", "parent", "depth", "position")
    )


def _order_by_euler_tour(messages_df: DataFrame, scratch_dir: str) -> DataFrame:
    with_previous_df = with_previous_message(
        messages_df, conversation_key(), "parent", scratch_dir
    )
    tree_df = materialize(
        with_previous_df.withColumn("parent", F.coalesce("answered", "parent")),
        scratch_dir,
    )
    return tree_df.join(
        _compute_tour_positions(tree_df.select("message", "parent"), scratch_dir),
        "message",
    )


def _compute_tour_positions(tree_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Compute ``depth`` and depth-first ``position`` from (``message``, ``parent``) edges.

    An Euler tour enters and exits each message once. Before entering a message, it has entered all
    earlier ones and exited all of those except the ancestors. The position therefore follows from
    two path lengths, back along the tour and up to the root, which pointer doubling computes in a
    logarithmic number of passes (Tarjan and Vishkin, 1985).
    """
    siblings_df = with_previous_message(
        tree_df, F.struct("message.conv_id", "parent"), "sibling", scratch_dir
    )
    last_child_df = (
        tree_df.groupBy("parent").agg(F.max("message")).toDF("message", "child")
    )
    neighbors_df = siblings_df.join(last_child_df, "message", "left")
    links = {
        _ENTERING: F.coalesce(
            _tour_node("sibling", _LEAVING), _tour_node("parent", _ENTERING)
        ),
        _LEAVING: F.coalesce(
            _tour_node("child", _LEAVING), _tour_node("message", _ENTERING)
        ),
        _CLIMBING: _tour_node("parent", _CLIMBING),
    }
    # A chain ends at a sentinel that is not in the graph. Each root has its own to avoid a hot key.
    sentinel = _tour_node("message", -1)
    edges = [
        F.struct(_tour_node("message", kind), F.coalesce(link, sentinel))
        for kind, link in links.items()
    ]
    graph_df = neighbors_df.select(F.inline(F.array(*edges))).toDF("node", "link")
    chains_df = resolve_link_chains(graph_df.withColumn("label", F.lit(0)), scratch_dir)

    tour_index, depth = (
        F.max(F.when(F.col("node.kind") == kind, F.col("steps")))
        for kind in (_ENTERING, _CLIMBING)
    )
    position = F.shiftright(tour_index + depth, 1).alias("position")
    return chains_df.groupBy(F.col("node.message").alias("message")).agg(
        position, depth.alias("depth")
    )


def _tour_node(message_col: str, kind: int) -> Column:
    node = F.struct(F.col(message_col).alias("message"), F.lit(kind).alias("kind"))
    return F.when(F.isnotnull(message_col), node)
