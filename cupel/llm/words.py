"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, stored as flat arrays in text order.

    Attributes:
        vocabulary: the distinct words, as bytes.
        ids: each word's index in the vocabulary.
        offsets: text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.
        starts: each word's start offset in the concatenated texts.
        ends: each word's end offset in the concatenated texts.
        bounds: each text's start offset in the concatenated texts, followed by the total length.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedBatch:
    """Split texts into words on spaces and ``separators``, lowercasing ASCII letters."""
    data, bounds = concat_text_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    return tokenize_by_char_class(normalized, normalized != ord(" "), bounds)


def tokenize_by_char_class(
    chars: np.ndarray, char_classes: np.ndarray, bounds: np.ndarray
) -> TokenizedBatch:
    """Tokenize bytes or code points into runs of the same class. Class zero marks separators."""
    is_boundary = np.ones(len(chars) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    is_word_char = char_classes.astype(bool, copy=False)
    runs = np.flatnonzero(is_word_char[run_bounds[:-1]])
    starts = run_bounds[runs]
    ends = run_bounds[runs + 1]
    buffers = prefix_sums(ends - starts) * chars.itemsize, np.compress(
        is_word_char, chars
    )
    words = pa.Array.from_buffers(
        pa.large_binary(), len(runs), [None, *map(pa.py_buffer, buffers)]
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(starts, bounds)
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends, bounds
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def prefix_sums(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to boundary offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment, giving zero for empty ones. The segments must cover all of ``values``."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    is_nonempty = bounds[:-1] < bounds[1:]
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums
