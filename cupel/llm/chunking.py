"""Content-defined chunking: a passage gets the same chunk boundaries wherever it occurs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from cupel.llm.words import concat_text_bytes

# Log2 of the polynomial rolling hash's window size in bytes.
_WINDOW_DOUBLINGS = 4
_HASH_BASE = 0x9E3779B1
_MIN_CHUNK_BYTES = 32


def chunk_by_content(texts: pa.Array, mean_bytes: int) -> list[list[bytes]]:
    """Split each text's UTF-8 bytes at character boundaries where the rolling hash is low.

    A split point depends only on the bytes just before it, never on its offset or on other texts.
    """
    data, text_offsets = concat_text_bytes(texts)
    candidates = np.flatnonzero(_rolling_hashes(data) <= (2**32 - 1) // mean_bytes)
    offsets_in_text = (
        candidates
        - text_offsets[np.searchsorted(text_offsets, candidates, side="right") - 1]
    )
    candidates = candidates[
        (offsets_in_text >= _MIN_CHUNK_BYTES) & (data[candidates] & 0xC0 != 0x80)
    ]
    boundaries = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= _MIN_CHUNK_BYTES], text_offsets
    )

    content = data.tobytes()
    chunks = [content[start:end] for start, end in pairwise(boundaries.tolist())]
    return [
        chunks[first:last]
        for first, last in pairwise(np.searchsorted(boundaries, text_offsets).tolist())
    ]


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the window ending at each byte by repeatedly combining half-width window hashes."""
    hashes = data * np.uint32(_HASH_BASE)
    for width in (1 << exponent for exponent in range(_WINDOW_DOUBLINGS)):
        hashes[width:] += hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32))
    return hashes
