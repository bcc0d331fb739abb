"""Word shingle sets, b-bit MinHash signatures and signature index keys."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cupel.llm.tasks import make_struct_array
from cupel.llm.words import prefix_sums, split_words

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, signature binary"

# Keep only the lowest 16 bits of each MinHash value (Li and König, 2010).
SYMBOL_DTYPE = np.dtype("<u2")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SignatureScheme:
    """Parameters for MinHash signatures and multi-index hashing (Norouzi et al., 2012).

    The Hamming distance between two signatures is the number of symbols that differ. If it is at
    most ``max_distance``, then by the pigeonhole principle some chunk differs in at most
    ``errors`` symbols. Each chunk is indexed once for every way of omitting that many symbols,
    so two such signatures are guaranteed to share a key.

    Attributes:
        chunks: number of chunks per signature.
        chunk_symbols: number of symbols per chunk.
        errors: number of mismatched symbols allowed in a chunk.
        seed: random seed for the hash functions.
    """

    chunks: int = 26
    chunk_symbols: int = 5
    errors: int = 1
    seed: int = 0

    @property
    def symbols(self) -> int:
        """The signature length in symbols."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair at this Jaccard similarity exceeds ``max_distance``."""
        return sum(
            math.comb(self.symbols, n)
            * (1 - similarity) ** n
            * similarity ** (self.symbols - n)
            for n in range(self.max_distance + 1, self.symbols + 1)
        )

    def chunk_numbers(self) -> Column:
        """Return an array column of all chunk indices."""
        return F.lit(list(range(self.chunks)))

    def keys(self, signature_col: str, chunk_col: str) -> Column:
        """Return an array column of the index keys for one signature chunk."""
        start = F.col(chunk_col) * self.chunk_symbols
        symbol_size = SYMBOL_DTYPE.itemsize
        symbols = [
            F.substring(signature_col, (start + offset) * symbol_size + 1, symbol_size)
            for offset in range(self.chunk_symbols)
        ]
        subsets = combinations(symbols, self.chunk_symbols - self.errors)
        return F.array(
            *[
                F.xxhash64(chunk_col, F.lit(i), *subset)
                for i, subset in enumerate(subsets)
            ]
        )

    def of_sets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. All sets must be non-empty."""
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=self.symbols, dtype="u4"
        )
        shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets]).astype(
            np.uint32
        )
        starts = prefix_sums([len(s) for s in shingle_sets])[:-1]
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers | 1
        ]
        return np.transpose(min_hashes).astype(SYMBOL_DTYPE)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text shorter than ``width`` words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that a short text still forms one full-width shingle.
    padded = np.insert(hashes[words.ids], np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + padded[shift:][
            : len(shingles)
        ]
    shingle_sets = []
    for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        count = max(end - start - width + 1, min(end - start, 1))
        row_shingles = np.sort(shingles[start + row * width :][:count])
        shingle_sets.append(
            np.concatenate(
                [
                    row_shingles[:1],
                    row_shingles[1:][row_shingles[1:] != row_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


def sketch_batch(signatures: SignatureScheme, width: int, texts: pa.Array) -> pa.Array:
    """Return a ``SKETCH_SCHEMA`` struct per text. Empty sets get a null digest and signature."""
    shingle_sets = compute_shingle_sets(texts, width)
    signature_rows = iter(signatures.of_sets([s for s in shingle_sets if len(s)]))
    return make_struct_array(
        n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
        set_digest=pa.array(
            [xxh3_128_digest(s) if len(s) else None for s in shingle_sets], pa.binary()
        ),
        signature=pa.array(
            [next(signature_rows).tobytes() if len(s) else None for s in shingle_sets],
            pa.binary(),
        ),
    )
