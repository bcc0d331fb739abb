"""Detect and remove corpus passages that overlap with a benchmark's test items.

The items' words are indexed in a broadcast suffix automaton and each document is scanned within
its partition, so the corpus is never shuffled. A word is a run of ASCII letters, ASCII digits and
any non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.groups import unique_column_name
from cupel.llm.suffix_automaton import ROOT, SuffixAutomaton
from cupel.llm.tasks import make_batch_udf, make_struct_array
from cupel.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedBatch,
    concat_text_bytes,
    split_words,
)
from cupel.scratch import materialize

_LEAK_SCHEMA = """struct<n_words: bigint, n_hit: bigint, longest_match: bigint, item_ids: array<string>,
    spans: array<struct<start: int, end: int>>, remaining_text: string, still_leaks: boolean>"""
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for detecting leaks and dropping contaminated documents.

    Attributes:
        words: a match of this many consecutive words of an item is a leak.
        item_coverage: a shorter match is also a leak if it covers this fraction of an item's words.
        document_coverage: a document is dropped if leaks exceed this fraction of its words.
        block_bytes: bytes of benchmark text per broadcast automaton, which uses about ten times
            as much memory. A larger benchmark is matched block by block, with the same result.
    """

    words: int = 10
    item_coverage: float = 1.0
    document_coverage: float = 0.5
    block_bytes: int = 8 << 20


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Report each document row's overlap with a benchmark of ``item_id`` and ``text`` rows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of leaked words), ``longest_match``,
    ``item_ids`` (sorted strings), ``spans`` (the leaks as half-open word index ranges) and
    ``remaining_text`` (the text with leaks removed, or null if it has no leaks).

    Null and empty texts have no words, in both inputs. Items that share an id count as one, and
    a null item id is reported as ``null``. Document ids are only passed through.
    """
    blocks = _broadcast_blocks(benchmark_df, thresholds)
    scanned_df = _scan_for_leaks(
        docs_df.select("doc_id", "text"), [(block, False) for block in blocks], "leak"
    )
    return scanned_df.select("doc_id", "leak.*").drop("still_leaks")


def remove_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Remove leaks from each row's ``text``. Clean rows, including null texts, are unchanged.

    A row is dropped if its leaks exceed ``document_coverage`` or removing them creates a new leak.
    """
    blocks = _broadcast_blocks(benchmark_df, thresholds)
    # The cleaned text is final only after the last block's scan; each block then verifies it once.
    passes = [(block, False) for block in blocks[:-1]] + [
        (block, True) for block in blocks[::-1]
    ]
    leak = F.col(leak_col := unique_column_name(docs_df, "leak"))
    is_within_threshold = (
        leak["n_hit"] <= thresholds.document_coverage * leak["n_words"]
    )
    clean_df = _scan_for_leaks(docs_df, passes, leak_col).filter(
        is_within_threshold & ~leak["still_leaks"]
    )
    return clean_df.withColumn("text", F.coalesce(leak["remaining_text"], "text")).drop(
        leak_col
    )


@dataclass
class _LeakState:
    """The matches accumulated so far for one text."""

    longest_match: int = 0
    item_ids: set[str] = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)


class _LeakMatcher:
    """A suffix automaton over benchmark items, with an index of the windows ending in each state.

    A window is a minimal n-gram of an item that counts as a leak. Every leak is a union of windows.
    """

    def __init__(self, items: pa.Table, thresholds: LeakThresholds) -> None:
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        sequences = [ids.tolist() for ids in np.split(words.ids, words.offsets[1:-1])]
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = words.vocabulary
        self._automaton = automaton = SuffixAutomaton(sequences)

        windows = np.fromiter(self._windows(sequences, thresholds), (np.int32, 3))
        states, widths, item_indices = np.unique(windows, axis=0).T
        self._widths = array("i", widths)
        self._owners = array("i", item_indices)
        self._shortest = min(self._widths, default=thresholds.words)
        window_offsets = array(
            "i", np.searchsorted(states, np.arange(len(automaton.links) + 1))
        )
        self._first_window = window_offsets
        # For each state, the nearest suffix link ancestor in which a window ends.
        self._next_ending = array("i", [ROOT]) * len(automaton.links)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            link = automaton.links[state]
            has_windows = window_offsets[link] < window_offsets[link + 1]
            self._next_ending[state] = link if has_windows else self._next_ending[link]

    def scan(self, words: TokenizedBatch, leak_states: list[_LeakState]) -> None:
        """Add each text's leaks to its entry in ``leak_states``."""
        symbols = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = symbols[words.ids]
        for row, start, end in self._stretches(symbols >= 0, words.offsets):
            matches = self._automaton.stream(symbols[start:end].tolist())
            for position, (state, match_length) in enumerate(
                matches, start - words.offsets[row] + 1
            ):
                if match_length >= self._shortest:
                    self._note_windows(state, match_length, position, leak_states[row])

    def _windows(
        self, sequences: list[list[int]], thresholds: LeakThresholds
    ) -> Iterator[tuple]:
        """Yield the state, width and item index of every window."""
        lengths = self._automaton.lengths
        links = self._automaton.links
        for item_index, sequence in enumerate(sequences):
            width = max(
                1,
                min(
                    thresholds.words,
                    math.ceil(thresholds.item_coverage * len(sequence)),
                ),
            )
            suffix_cache: dict[int, int] = {}
            for state, match_length in self._automaton.stream(sequence):
                if match_length >= width:
                    suffix = state
                    while lengths[links[suffix]] >= width:
                        suffix = suffix_cache.get(links[suffix], links[suffix])
                    suffix_cache[state] = suffix
                    yield suffix, width, item_index

    def _stretches(
        self, in_vocabulary: np.ndarray, offsets: np.ndarray
    ) -> list[list[int]]:
        """Return the row, start and end of each in-vocabulary run long enough to hold a window.

        An out-of-vocabulary word resets the automaton to its root, so no match spans two runs.
        """
        is_boundary = np.ones(len(in_vocabulary) + 1, bool)
        is_boundary[1:-1] = in_vocabulary[1:] != in_vocabulary[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(
            in_vocabulary[bounds[:-1]] & (np.diff(bounds) >= self._shortest)
        )
        rows = np.searchsorted(offsets, bounds[runs], side="right") - 1
        return np.column_stack([rows, bounds[runs], bounds[runs + 1]]).tolist()

    def _note_windows(
        self, state: int, match_length: int, end: int, leaks: _LeakState
    ) -> None:
        max_width = 0
        while state != ROOT:
            for window in range(
                self._first_window[state], self._first_window[state + 1]
            ):
                if self._widths[window] <= match_length:
                    max_width = max(max_width, self._widths[window])
                    leaks.item_ids.add(self._item_ids[self._owners[window]])
            state = self._next_ending[state]
        if max_width:
            leaks.spans.append((end - max_width, end))
            leaks.longest_match = max(leaks.longest_match, match_length)


def _broadcast_blocks(
    benchmark_df: DataFrame, thresholds: LeakThresholds
) -> list[Broadcast[_LeakMatcher]]:
    """Hash-partition the benchmark into size-bounded blocks and broadcast a matcher for each."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias(
        "item_id"
    )
    items_df = benchmark_df.select(item_id, "text").filter("text != ''")
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / thresholds.block_bytes)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    broadcast = benchmark_df.sparkSession.sparkContext.broadcast
    return [
        broadcast(_LeakMatcher(items_df.filter(block == i).toArrow(), thresholds))
        for i in range(num_blocks)
    ]


def _scan_for_leaks(
    df: DataFrame, passes: list[tuple[Broadcast, bool]], output_col: str
) -> DataFrame:
    """Add a struct column describing the leaks in ``text``.

    Each pass pairs a block with a flag for whether it also verifies the cleaned text.
    """
    df = df.withColumn(output_col, F.lit(None).cast(_LEAK_SCHEMA))
    for pass_index, (block, verifies) in enumerate(passes):
        scan_udf = make_batch_udf(
            df.sparkSession, partial(_scan_batch, block, verifies), _LEAK_SCHEMA
        )
        df = (materialize(df) if pass_index else df).withColumn(
            output_col, scan_udf("text", output_col)
        )
    return df


def _scan_batch(
    block: Broadcast[_LeakMatcher], verifies: bool, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    words = split_words(texts, NON_ALPHANUMERIC)
    leak_states = [
        _restore_leak_state(leak) if leak else _LeakState()
        for leak in earlier.to_pylist()
    ]
    block.value.scan(words, leak_states)
    spans = [_merged(leaks.spans) for leaks in leak_states]
    data = concat_text_bytes(texts)[0]
    remaining = [
        _remove_spans(data, words, row, row_spans) if row_spans else None
        for row, row_spans in enumerate(spans)
    ]
    remaining = pa.array(remaining, pa.string())
    residual_leaks = [_LeakState() for _ in leak_states]
    if verifies:
        block.value.scan(split_words(remaining, NON_ALPHANUMERIC), residual_leaks)
    still_leaks = pa.array([bool(leaks.spans) for leaks in residual_leaks])
    return make_struct_array(
        n_words=words.counts,
        n_hit=pa.array(
            [sum(end - start for start, end in row_spans) for row_spans in spans],
            pa.int64(),
        ),
        longest_match=pa.array(
            [leaks.longest_match for leaks in leak_states], pa.int64()
        ),
        item_ids=pa.array(
            [sorted(leaks.item_ids) for leaks in leak_states], pa.list_(pa.string())
        ),
        spans=pa.array(spans, _SPANS_TYPE),
        remaining_text=remaining,
        still_leaks=pc.or_(
            still_leaks, pc.struct_field(earlier, "still_leaks").fill_null(False)
        ),
    )


def _restore_leak_state(leak: dict) -> _LeakState:
    spans = [(span["start"], span["end"]) for span in leak["spans"]]
    return _LeakState(leak["longest_match"], set(leak["item_ids"]), spans)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    data: np.ndarray, words: TokenizedBatch, row: int, spans: list[tuple[int, int]]
) -> str:
    """Remove spans from a text, keeping the surrounding separators so no words are concatenated."""
    word_offset = words.offsets[row]
    position = words.bounds[row]
    parts = []
    for start, end in spans:
        parts.append(data[position : words.starts[word_offset + start]])
        position = words.ends[word_offset + end - 1]
    parts.append(data[position : words.bounds[row + 1]])
    return b"".join(parts).decode(errors="replace")
