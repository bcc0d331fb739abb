"""Tests for benchmark leak detection and removal, using a brute-force reference."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm.decontamination import LeakThresholds, find_leaks, remove_leaks
from cupel.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_preserves_columns,
    make_documents_df,
    sort_rows,
    generate_text,
    tokenize_text,
)
from tests.support import frame, get_physical_plan, collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def make_benchmark_df(spark, *rows):
    return frame(spark, "item_id bigint, text string", *rows)


def expected_leaks(docs, items, limits):
    for doc_id, text in docs:
        words = tokenize_text(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = tokenize_text(item_text, WORD_PATTERN)
            ngram_size = max(
                1, min(limits.words, math.ceil(limits.item_coverage * len(item_words)))
            )
            ngrams = {
                tuple(item_words[i : i + ngram_size])
                for i in range(len(item_words) - ngram_size + 1)
            }
            for i in range(len(words)):
                if tuple(words[i : i + ngram_size]) in ngrams:
                    hit_positions.update(range(i, i + ngram_size))
                    matched_ids.add("null" if item_id is None else str(item_id))
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


def assert_matches_brute_force(spark, docs, items, limits):
    result_df = find_leaks(
        make_documents_df(spark, *docs), make_benchmark_df(spark, *items), limits
    )
    actual = collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert actual == sort_rows(expected_leaks(docs, items, limits))


@given(st.lists(SEQUENCES, max_size=4), st.lists(st.integers(0, 3), max_size=20))
def test_suffix_automaton_tracks_longest_match(sequences, stream):
    def is_substring(tokens):
        return not tokens or any(
            bytes(tokens) in bytes(sequence) for sequence in sequences
        )

    for end, (_, match_length) in enumerate(
        SuffixAutomaton(sequences).stream(stream), start=1
    ):
        assert match_length == max(
            n for n in range(end + 1) if is_substring(stream[end - n : end])
        )


@pytest.mark.parametrize(
    "limits",
    [
        LeakThresholds(),
        LeakThresholds(words=6, item_coverage=0.7),
        LeakThresholds(words=7, block_bytes=150),
    ],
)
def test_matches_brute_force_on_small_vocabulary(spark, limits):
    rng = random.Random(1)

    def make_text(min_words, max_words):
        num_words = rng.randint(min_words, max_words)
        return "".join(
            rng.choice("aAé") + rng.choice(" ,\n_") for _ in range(num_words)
        )

    items = [(n, make_text(4, 14)) for n in range(14)]
    assert_matches_brute_force(
        spark, [(n, make_text(0, 40)) for n in range(200)], items, limits
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "TWO"),
        (10, "repeated row"),
        (9, "a repeated"),
    ]
    items += [(9, "a repeated"), (9, "same id"), (3, LONG_TEXT[-119:])]
    assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS, items, LeakThresholds())


def test_handles_empty_corpus_or_benchmark(spark):
    assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS[:5], [], LeakThresholds())
    assert remove_leaks(
        make_documents_df(spark), make_benchmark_df(spark, (1, "item"))
    ).isEmpty()


@pytest.mark.parametrize("limits", [LeakThresholds(), LeakThresholds(block_bytes=50)])
def test_removes_leaks_and_drops_heavily_contaminated_documents(spark, limits):
    item = generate_text("item", 14)
    other_words = generate_text("other", 10).split()
    clean_text = generate_text("own", 30)
    nested_leak = " ".join([*other_words[:5], item, *other_words[5:]])
    rows = [
        (1, f"{clean_text}\n{item.upper()}. End"),
        (2, f"{item} only"),
        (3, f"{clean_text} {nested_leak}"),
    ]
    docs_df = make_documents_df(spark, *rows, (4, clean_text), (5, None))
    benchmark_df = make_benchmark_df(spark, (1, item), (2, " ".join(other_words)))

    report_df = find_leaks(docs_df, benchmark_df).filter("doc_id = 1")
    assert collect_sorted_rows(report_df, "longest_match", "spans") == [
        (14, [{"start": 30, "end": 44}])
    ]
    cleaned_df = remove_leaks(docs_df, benchmark_df, limits)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, f"{clean_text}\n. End"),
        (4, clean_text),
        (5, None),
    ]
    assert_preserves_columns(cleaned_df, docs_df)
    assert "Exchange" not in get_physical_plan(cleaned_df)
