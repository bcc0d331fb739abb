"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm.minhash import SYMBOL_DTYPE, SignatureScheme
from cupel.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_preserves_columns,
    make_documents_df,
    generate_text,
    tokenize_text,
)
from tests.support import frame, collect_sorted_rows


def expected_groups(rows):
    """Return each document's ID, shingle count, connected component and keep flag."""
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_text(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n]))
        for n in sorted(shingles)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_signatures_within_max_distance_always_share_a_key(spark):
    scheme = SignatureScheme()
    rng = np.random.default_rng(0)
    original = rng.integers(1 << 16, size=scheme.symbols).astype(SYMBOL_DTYPE)
    rows = [(0, original.tobytes())]
    for signature_id in range(1, 41):
        # Worst case: two mismatches per chunk, with one fewer in total for the first 20 signatures.
        positions = [
            5 * chunk + offset
            for chunk in range(26)
            for offset in rng.choice(5, 2, False)
        ]
        mutated = original.copy()
        mutated[
            rng.permutation(positions)[: scheme.max_distance + (signature_id > 20)]
        ] ^= 1
        rows.append((signature_id, mutated.tobytes()))
    chunks = frame(spark, "n int, signature binary", *rows).select(
        "*", F.explode(scheme.chunk_numbers()).alias("chunk")
    )
    keys = collect_sorted_rows(
        chunks.select("n", F.explode(scheme.keys("signature", "chunk")))
    )
    original_keys = {key for signature_id, key in keys if signature_id == 0}
    assert {signature_id for signature_id, key in keys if key in original_keys} == set(
        range(21)
    )
    pairs_per_miss = [1 / scheme.miss_chance(similarity) for similarity in (0.75, 0.8)]
    assert pairs_per_miss == pytest.approx([8000, 7_000_000], rel=0.05)


def test_signature_hamming_distance_is_binomial():
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(2000, 80), dtype=np.uint64
    )
    left, right = (
        SignatureScheme().of_sets(list(subset))
        for subset in (hashes[:, :70], hashes[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(130 / 4, abs=0.5)
    assert distances.var() == pytest.approx(130 * 3 / 16, rel=0.15)


@pytest.mark.parametrize("tile_nodes", [2048, 6])
def test_groups_transitive_chains_and_threshold_cases_match_brute_force(
    spark, tile_nodes
):
    rng = random.Random(2)
    base = generate_text("base", 150)
    chain = [generate_text("chain", 100)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    variants = [apply_random_edits(base, rng.randint(0, 7), rng) for _ in range(50)]
    variants += [apply_random_edits(variant, 1, rng) for variant in variants[:15]]
    boundary_texts = [
        generate_text("at", 44),
        generate_text("at", 34),
        generate_text("below", 45),
        generate_text("below", 34),
    ]
    short_texts = [
        "a b",
        "A\n b",
        "a b c",
        "a b c d e",
        "a b c d e f",
        "x x x x x x x",
        "x x x x x",
    ]
    texts = [*chain, *variants, *boundary_texts, *short_texts, None, "", " "]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = find_near_duplicates(
        make_documents_df(spark, *rows), SimilarityConfig(tile_nodes=tile_nodes)
    )
    assert collect_sorted_rows(result) == expected_groups(rows)


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(
        spark,
        *EDGE_CASE_DOCUMENTS,
        (8, f"{LONG_TEXT} more"),
        (9, "A text without an id"),
    )
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(tile_shingles=1000))
    assert [n for (n,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
    ]
    assert_preserves_columns(deduplicated_df, docs)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark)).isEmpty()
