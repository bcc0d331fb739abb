"""Language-agnostic text statistics that distinguish prose from lists, markup and noise."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.tasks import make_batch_udf, make_struct_array
from cupel.llm.words import (
    WHITESPACE,
    TokenizedBatch,
    as_bytes,
    concat_text_bytes,
    segment_sums,
    split_words,
)

_PROSE_PUNCTUATION = ".,;:'\"()-"

# Each of these statistics is the fraction of a text's bytes that belong to the given class.
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": WHITESPACE,
    "punctuation_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": bytes(
        ord(c) for c in string.punctuation if c not in _PROSE_PUNCTUATION
    ),
}

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "log_words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` of each row's full text. A null text gives zeros."""
    schema = ", ".join(f"{name} float" for name in STATISTICS)
    stats = make_batch_udf(docs.sparkSession, _compute_batch_stats, schema)("text")
    return docs.select("doc_id", stats.alias("figures")).select("doc_id", "figures.*")


def _compute_batch_stats(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    stats = (
        _compute_byte_stats(texts)
        | _compute_word_stats(words)
        | _compute_line_stats(texts, words.counts)
    )
    return make_struct_array(
        **{name: stats[name].astype(np.float32) for name in STATISTICS}
    )


def _compute_byte_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = concat_text_bytes(texts)
    counts = np.array(
        [np.bincount(data[start:end], minlength=256) for start, end in pairwise(bounds)]
    )
    shares = counts / np.maximum(np.diff(bounds), 1)[:, None]
    return {
        name: shares[:, list(chars)].sum(axis=1)
        for name, chars in _BYTE_CLASSES.items()
    }


def _compute_word_stats(words: TokenizedBatch) -> dict[str, np.ndarray]:
    counts = words.counts
    lengths = words.ends - words.starts
    divisor = np.maximum(counts, 1)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    row_word_keys, frequencies = np.unique(
        row_indices << 32 | words.ids, return_counts=True
    )
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, row_word_keys >> 32, frequencies - 1)
    return {
        "log_words": np.log1p(counts),
        "log_word_length": np.log1p(segment_sums(lengths, words.offsets) / divisor),
        "short_word_share": segment_sums((lengths == 2) | (lengths == 3), words.offsets)
        / divisor,
        "distinct_word_share": np.bincount(row_word_keys >> 32, minlength=len(counts))
        / divisor,
        "top_word_share": max_repeats / divisor,
    }


def _compute_line_stats(
    texts: pa.Array, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    num_lines, num_distinct, num_terminated = np.array(
        [_line_counts(text) for text in as_bytes(texts)]
    ).T
    divisor = np.maximum(num_lines, 1)
    return {
        "log_words_per_line": np.log1p(word_counts / divisor),
        "repeated_line_share": (num_lines - num_distinct) / divisor,
        "finished_line_share": num_terminated / divisor,
    }


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Count the non-blank lines: total, distinct, and those ending in terminal punctuation."""
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    return len(lines), len(set(lines)), sum(line[-1] in b'.!?"' for line in lines)
