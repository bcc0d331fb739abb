"""Graph traversal to any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and makes executor loss
cheap to recover from. A node's neighbours are never collected in one task: high-degree nodes are
reduced by partial aggregation and salted in joins. The result is materialized in ``output_dir``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.skew import join_lookup
from cupel.scratch import materialize, materialize_with_metrics, scratch_folder

# Maximum number of tasks that one node's edges are spread across.
_NUM_SALT_BUCKETS = 1024


class _IterationResult(NamedTuple):
    """The materialized output of an iteration, with its total and flagged row counts."""

    rows: DataFrame
    total: int
    flagged: int


def resolve_link_chains(
    links_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Follow each ``node``'s ``link`` until it points outside the set of nodes.

    For each node, returns the terminal node's ``label`` as ``last``, its outgoing ``link``, and
    the number of ``steps`` to reach it. All three are null if the path enters a cycle.

    Uses pointer jumping: each iteration doubles the distance covered. While any acyclic path is
    unresolved, at least one resolves per iteration, so if none does, only cyclic paths remain.
    """
    with scratch_folder(links_df.sparkSession) as scratch_dir:
        initial_df = links_df.selectExpr(
            "node", "label AS last", "link", "0L AS steps", "false AS ended"
        )
        active_df, active_count, _ = _materialize_iteration(initial_df, scratch_dir)
        resolved_df = active_df.limit(0)
        while active_count:
            extended_df = _extend_paths(
                active_df, active_count, active_df.union(resolved_df)
            )
            extended_df, _, resolved_count = _materialize_iteration(
                extended_df, scratch_dir, flag="ended"
            )
            if not resolved_count:
                break
            resolved_df = resolved_df.union(extended_df.filter("ended"))
            active_df, active_count = (
                extended_df.filter("NOT ended"),
                active_count - resolved_count,
            )
        cyclic_df = active_df.select("node")
        all_paths_df = resolved_df.drop("ended").unionByName(
            cyclic_df, allowMissingColumns=True
        )
        return materialize(all_paths_df, output_dir)


def connected_components(
    edges_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Return each node's ``component``, given undirected edges between ``node`` and ``other``.

    A component is identified by its smallest node, which is itself omitted from the output.
    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until every component is a star around its smallest node.
    """
    with scratch_folder(edges_df.sparkSession) as scratch_dir:
        oriented_df = materialize(
            _orient_edges(edges_df, F.col("node"), F.col("other")), scratch_dir
        )
        while not _is_star_forest(oriented_df):
            oriented_df = materialize(
                _small_star(_large_star(oriented_df)), scratch_dir
            )
        return materialize(oriented_df.toDF("node", "component"), output_dir)


def _materialize_iteration(
    df: DataFrame, scratch_dir: str, flag: str = "false"
) -> _IterationResult:
    count_exprs = {"total": F.count("*"), "flagged": F.count_if(F.expr(flag))}
    materialized_df, metrics = materialize_with_metrics(df, scratch_dir, **count_exprs)
    return _IterationResult(materialized_df, **metrics)


def _extend_paths(
    active_df: DataFrame, active_count: int, all_paths_df: DataFrame
) -> DataFrame:
    """Extend each active path by appending the path of the node it links to."""
    successors_df = all_paths_df.selectExpr(
        "node AS link", "struct(last, link, steps, ended) AS next"
    )
    return join_lookup(
        active_df, successors_df, ["link"], row_count=active_count
    ).select(
        "node",
        F.coalesce("next.last", "last").alias("last"),
        F.coalesce("next.link", "link").alias("link"),
        (F.col("steps") + F.coalesce(F.col("next.steps") + 1, F.lit(0))).alias("steps"),
        F.coalesce("next.ended", F.lit(True)).alias("ended"),
    )


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    edge_cols = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges_df.filter(src != dst).select(*edge_cols).distinct()


def _with_min_neighbour(edges_df: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum lower neighbour of each edge's ``endpoint``, or null if none.

    Every edge is salted, and a node's minimum is replicated only for the salts its edges use.
    This spreads a high-degree node across many tasks without a separate skew detection pass.
    """
    salted_df = edges_df.withColumn(
        "salt", F.pmod(F.hash("high", "low"), F.lit(_NUM_SALT_BUCKETS))
    )
    neighbours_df = edges_df.select(
        F.col("high").alias(endpoint), F.col("low").alias("lowest")
    )
    combined_df = neighbours_df.unionByName(
        salted_df.select(endpoint, "salt"), allowMissingColumns=True
    )
    agg_exprs = F.min("lowest").alias("lowest"), F.collect_set("salt").alias("salt")
    replicated_df = (
        combined_df.groupBy(endpoint)
        .agg(*agg_exprs)
        .withColumn("salt", F.explode("salt"))
    )
    return salted_df.join(
        replicated_df.filter("lowest IS NOT NULL"), [endpoint, "salt"], "left"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = _with_min_neighbour(edges_df, "low")
    return min_neighbour_df.select(
        "high", F.coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    src = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low"))
    return _orient_edges(_with_min_neighbour(edges_df, "high"), src, F.col("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an edge to a lower node has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("points"), F.count("*").alias("all")
    )
    return degrees_df.filter("points = 1 AND all > 1").isEmpty()
