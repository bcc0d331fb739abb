"""Link similar nodes within groups of any size, without enumerating all pairs.

A tile is a set of nodes that one task can compare in bounded memory. The task returns a spanning
forest of the similarity graph, which has the same connected components but fewer edges than nodes.

A small group is a single tile. In a larger group, every member is first compared with a central
pivot. Members that match it are connected through it and need no pairwise comparison, so a huge
group of near-duplicates takes linear work. The others are hash-partitioned into blocks, and each
of those blocks is paired in a tile with every other block of the group, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.groups import with_group_aggregates
from cupel.llm.tasks import Batches, map_batches
from cupel.llm.words import prefix_sums
from cupel.scratch import materialize

# Takes one node of a tile and an array of candidates, and returns a mask of the similar ones.
Comparison = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GroupLinker:
    """Finds edges between similar nodes within each group.

    Attributes:
        payloads: materialized rows with each ``node`` and the binary ``payload`` to compare.
        comparison: a factory that builds a tile's comparison function from its payloads.
        centrality: the ``centrality`` of each ``node``. Used only to select pivots, so it affects
            performance but not correctness.
        scratch: a shared folder for intermediate results.
    """

    payloads: DataFrame
    comparison: Callable[[list[bytes]], Comparison]
    centrality: DataFrame
    scratch: str

    def links(self, members: DataFrame) -> DataFrame:
        """Return (``node``, ``other``) edges that connect all similar members of each group.

        ``members`` has the columns ``group``, ``node``, ``share`` (the fraction of a tile that the
        node occupies, at most 0.5) and ``load`` (the sum of the group's shares).
        """
        nodes = F.sort_array(F.collect_list("node")).alias("nodes")
        small_groups = (
            members.filter("load <= 1").groupBy("group").agg(nodes).select("nodes")
        )
        large_groups = members.filter("load > 1")
        if large_groups.isEmpty():
            return self._forests(_explode_tiles(small_groups))
        pivot_edges, flagged = self._around_pivots(large_groups)
        return pivot_edges.union(
            self._forests(
                _explode_tiles(small_groups).union(_build_block_tiles(flagged))
            )
        )

    def _around_pivots(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the pivot edges and the members, flagging unmatched ones as ``is_outside``."""
        pivot = F.max_by("node", F.struct("centrality", "node")).alias("pivot")
        with_pivot = with_group_aggregates(
            members.join(self.centrality, "node"), "group", "node", pivot
        )
        with_pivot = with_pivot.withColumn(
            "nodes", F.sort_array(F.array("node", "pivot"))
        )
        with_pivot = materialize(with_pivot, self.scratch)
        pair_tiles = _explode_tiles(with_pivot.filter("node != pivot").select("nodes"))
        pivot_edges = materialize(self._forests(pair_tiles), self.scratch)
        matched = pivot_edges.select(
            F.sort_array(F.array("node", "other")).alias("nodes"), "other"
        )
        is_outside = (F.col("node") != F.col("pivot")) & F.isnull("other")
        flagged = with_pivot.join(matched, "nodes", "left").withColumn(
            "is_outside", is_outside
        )
        return pivot_edges, flagged.select("group", "node", "share", "is_outside")

    def _forests(self, tiles: DataFrame) -> DataFrame:
        content = F.collect_list(F.struct("node", "payload")).alias("content")
        tile_payloads = (
            tiles.join(self.payloads, "node")
            .groupBy("tile")
            .agg(content)
            .select("content")
        )
        build_forests = partial(_build_tile_forests, self.comparison)
        return map_batches(tile_payloads, build_forests, "node bigint, other bigint")


def build_spanning_forest(
    num_nodes: int, are_similar: Comparison
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest's (child, parent) edges, comparing only against unvisited nodes."""
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        frontier = [int(unvisited[0])]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            node = frontier.pop()
            is_similar = are_similar(node, unvisited)
            children, unvisited = unvisited[is_similar].tolist(), unvisited[~is_similar]
            frontier += children
            yield from ((child, node) for child in children)


def _explode_tiles(node_lists: DataFrame) -> DataFrame:
    """Assign a ``tile`` id to each distinct ``nodes`` array and explode to one row per ``node``."""
    tiles = node_lists.distinct().withColumn("tile", F.xxhash64("nodes"))
    return tiles.select("tile", F.explode("nodes").alias("node"))


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each ``is_outside`` member with every other member of its group."""
    is_outside = F.col("is_outside")
    block_share = 2 * F.col("share")
    num_outer = F.ceil(F.sum(F.when(is_outside, block_share))).alias("outer")
    num_inner = F.ceil(F.sum(F.when(~is_outside, block_share))).alias("inner")
    with_counts = with_group_aggregates(
        members, "group", "node", num_outer, num_inner
    ).filter("outer > 0")

    num_outer = F.col("outer")
    num_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    block = F.when(is_outside, F.pmod(node_hash, num_outer)).otherwise(
        num_outer + F.pmod(node_hash, num_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outside, num_outer + num_inner).otherwise(num_outer) - 1
    )
    block_pairs = with_counts.select(
        "group", "node", block.alias("own"), F.explode(partner_blocks).alias("partner")
    )
    tile_id = F.xxhash64(
        "group", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return block_pairs.filter("own != partner").select(tile_id.alias("tile"), "node")


def _build_tile_forests(
    comparison: Callable[[list[bytes]], Comparison], batches: Batches
) -> Batches:
    """For each tile, yield edges from every node to the smallest one in its connected component."""
    for batch in batches:
        content = batch["content"].flatten()
        nodes = content.field("node").to_numpy()
        payloads = content.field("payload").to_pylist()
        roots = np.arange(len(nodes))
        for start, end in pairwise(
            prefix_sums(batch["content"].value_lengths()).tolist()
        ):
            for node, parent in build_spanning_forest(
                end - start, comparison(payloads[start:end])
            ):
                roots[start + node] = roots[start + parent]
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        has_edge = min_nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[has_edge], "other": min_nodes[roots][has_edge]}
        )
