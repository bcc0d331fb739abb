"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Collapse documents with identical shingle sets into a single node.
2. Compare the signatures of nodes that share an index key. This finds every pair within the
   maximum Hamming distance and connects those nodes into candidate clusters.
3. Compare the full shingle sets within each candidate cluster and keep only the verified edges.

False negatives can only come from the signature step, and only when no other path puts both nodes
in the same candidate cluster. With the default settings, the probability is about 1 in 8,000 at
the similarity threshold and about 1 in 7 million at a similarity of 0.8.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.groups import (
    salted_join,
    document_key,
    select_documents,
    aggregate_with_salts,
    with_group_aggregates,
)
from cupel.llm.minhash import (
    SKETCH_SCHEMA,
    SYMBOL_DTYPE,
    SignatureScheme,
    compute_shingle_sets,
    sketch_batch,
)
from cupel.llm.tasks import make_batch_udf
from cupel.llm.tiles import Comparison, GroupLinker
from cupel.llm.words import prefix_sums
from cupel.operators.graph import connected_components
from cupel.scratch import materialize, scratch_folder


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. Text is split on ASCII whitespace and
            lowercased (A-Z only).
        percent: minimum Jaccard similarity for a match, as a percentage. If you lower it, check
            ``SignatureScheme.miss_chance``.
        signatures: MinHash signature and index parameters.
        tile_nodes: approximate maximum number of nodes a task compares at once.
        tile_shingles: approximate maximum number of shingles a task holds in memory, in addition
            to two full texts.
    """

    shingle_words: int = 5
    percent: int = 75
    signatures: SignatureScheme = SignatureScheme()
    tile_nodes: int = 2048
    tile_shingles: int = 1 << 20


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows whose texts are near-duplicates, directly or transitively.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ID in the cluster) and ``kept`` (whether the row is that representative document).
    Null texts and texts without words never match. Null IDs sort last. Rows with the same ID and
    text get the same result; rows that share only an ID are treated as separate documents.
    """
    return _cluster_documents(docs, config).select(
        "document.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("document") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows ``find_near_duplicates`` keeps: one per cluster, even if that row repeats."""
    leaders_df = _cluster_documents(docs, config).filter("document = leader")
    return select_documents(docs, leaders_df.select("document"))


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and cluster ``leader`` key."""
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", "text")
    sketch_fn = partial(sketch_batch, config.signatures, config.shingle_words)
    sketch = make_batch_udf(spark, sketch_fn, SKETCH_SCHEMA)("text")
    sketches_df = texts_df.select(document_key().alias("document"), sketch.alias("own"))
    with scratch_folder(spark) as scratch:
        sketches_df = materialize(sketches_df.select("document", "own.*"), scratch)
        non_empty_docs_df = sketches_df.filter("n_shingles > 0")
        nodes_df = materialize(_deduplicate_shingle_sets(non_empty_docs_df), scratch)
        components_df = _find_connected_components(nodes_df, texts_df, config, scratch)

        component = F.coalesce("component", "node").alias("component")
        labelled_df = nodes_df.join(components_df, "node", "left")
        labelled_df = materialize(
            labelled_df.select("set_digest", "salts", "first", component), scratch
        )
        with_leader_df = with_group_aggregates(
            labelled_df, "component", "first", F.min("first").alias("leader")
        )
        clustered_df = salted_join(
            non_empty_docs_df, with_leader_df, "set_digest", "document"
        )
        empty_docs_df = sketches_df.filter("n_shingles = 0").withColumn(
            "leader", F.col("document")
        )
        columns = ["document", "n_shingles", "leader"]
        return materialize(
            clustered_df.select(columns).union(empty_docs_df.select(columns))
        )


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    """Return one ``node`` ID per distinct set, with its sketch and ``first`` document key."""
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "signature")]
    distinct_sets_df = aggregate_with_salts(
        sketches_df,
        "set_digest",
        "document",
        F.min("document").alias("first"),
        *sketch_aggs,
    )
    return distinct_sets_df.withColumn("node", F.monotonically_increasing_id())


def _find_connected_components(
    nodes_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig, scratch: str
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller ID."""
    buckets_df = materialize(
        _find_candidate_buckets(nodes_df, config, scratch), scratch
    )
    # The source of many near-duplicates appears in more of their large buckets than any of them.
    centrality_df = buckets_df.groupBy("node").agg(F.sum("load").alias("centrality"))
    signatures_df = nodes_df.select("node", F.col("signature").alias("payload"))
    make_hamming_comparator = partial(
        _make_signature_comparator, config.signatures.max_distance
    )
    candidate_edges_df = GroupLinker(
        signatures_df, make_hamming_comparator, centrality_df, scratch
    ).links(buckets_df)

    members_df = _get_component_members(
        connected_components(candidate_edges_df, scratch), nodes_df, config
    )
    members_df = materialize(members_df, scratch)
    shingle_sets_df = materialize(
        _recompute_shingles(members_df, texts_df, config.shingle_words), scratch
    )
    make_exact_comparator = partial(_make_jaccard_comparator, config.percent)
    verified_edges_df = GroupLinker(
        shingle_sets_df, make_exact_comparator, centrality_df, scratch
    ).links(members_df)
    return connected_components(verified_edges_df, scratch)


def _find_candidate_buckets(
    nodes_df: DataFrame, config: SimilarityConfig, scratch: str
) -> DataFrame:
    """Return the members of every index bucket that contains more than one node."""
    scheme = config.signatures
    tile_share = 1 / max(config.tile_nodes, 2)
    chunks_df = nodes_df.select(
        "node", "signature", F.explode(scheme.chunk_numbers()).alias("chunk")
    )
    keys_df = chunks_df.select(
        "node", F.explode(scheme.keys("signature", "chunk")).alias("group")
    )
    # Materialize so that adaptive query execution can split skewed keys in the join.
    bucket_sizes_df = materialize(
        keys_df.groupBy("group").count().filter("count > 1"), scratch
    )
    load = (F.col("count") * tile_share).alias("load")
    return keys_df.join(bucket_sizes_df, "group").select(
        "group", "node", F.lit(tile_share).alias("share"), load
    )


def _get_component_members(
    components_df: DataFrame, nodes_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each component's nodes, including the root, with their ``first`` document keys."""
    roots_df = components_df.select(
        F.col("component").alias("node"), "component"
    ).distinct()
    shingle_share = F.col("n_shingles") / config.tile_shingles
    tile_share = F.least(
        F.greatest(shingle_share, F.lit(1 / config.tile_nodes)), F.lit(0.5)
    )
    members_df = (
        components_df.union(roots_df).toDF("node", "group").join(nodes_df, "node")
    )
    members_df = members_df.select("group", "node", "first", tile_share.alias("share"))
    return with_group_aggregates(
        members_df, "group", "node", F.sum("share").alias("load")
    )


def _recompute_shingles(
    members_df: DataFrame, texts_df: DataFrame, width: int
) -> DataFrame:
    """Recompute the members' shingle sets, which were not stored as they are larger than the text."""

    def serialize_shingle_sets(batch: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in compute_shingle_sets(batch, width)],
            pa.binary(),
        )

    doc_keys_df = members_df.select(F.col("first").alias("document"), "node")
    payload = make_batch_udf(texts_df.sparkSession, serialize_shingle_sets, "binary")(
        "text"
    )
    return select_documents(texts_df, doc_keys_df).select(
        "node", payload.alias("payload")
    )


def _make_signature_comparator(max_distance: int, payloads: list[bytes]) -> Comparison:
    signatures = np.frombuffer(b"".join(payloads), SYMBOL_DTYPE).reshape(
        len(payloads), -1
    )

    def is_within_distance(node: int, candidates: np.ndarray) -> np.ndarray:
        return (signatures[candidates] != signatures[node]).sum(
            axis=1, dtype=np.uint16
        ) <= max_distance

    return is_within_distance


def _make_jaccard_comparator(percent: int, payloads: list[bytes]) -> Comparison:
    sizes = np.array([len(payload) // 8 for payload in payloads])
    encoded = pa.array(np.frombuffer(b"".join(payloads), np.uint64)).dictionary_encode()
    shingle_sets = np.split(
        encoded.indices.to_numpy().astype(np.intp), prefix_sums(sizes)[1:-1]
    )
    membership_mask = np.zeros(len(encoded.dictionary), np.int32)

    def meets_threshold(node: int, candidates: np.ndarray) -> np.ndarray:
        membership_mask[shingle_sets[node]] = 1
        matches = membership_mask[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        membership_mask[shingle_sets[node]] = 0
        intersection_sizes = np.add.reduceat(
            matches, prefix_sums(sizes[candidates])[:-1], dtype=np.int32
        )
        return 100 * intersection_sizes.astype(np.int64) >= percent * (
            sizes[node] + sizes[candidates] - intersection_sizes
        )

    return meets_threshold
