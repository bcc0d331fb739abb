"""Byte-level BPE tokenization, with exact merging of independently encoded text chunks."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from cupel.errors import ConfigError

# Split pattern of the byte-level pre-tokenizer. BPE merges never cross pre-token boundaries.
_PRETOKENIZE_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in the vocabulary; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@lru_cache(maxsize=2)
def load_vocabulary(definition: str) -> ByteBpe:
    """Load the vocabulary from a tokenizer's JSON definition, cached per process."""
    return ByteBpe(definition)


class ByteBpe:
    """A byte-level BPE tokenizer that matches ``tokenizers`` output for the same definition."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        _require_plain_byte_level(config)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = dict(enumerate(non_printable_bytes, start=256))
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._special = set(special_tokens)
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        id_to_token = {token_id: token for token, token_id in ranks.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self.id_type = np.min_scalar_type(len(self._tokens))

    def encode(self, text: bytes) -> list[int]:
        """Encode text as token ids. Special token strings are encoded as special tokens."""
        decoded = text.decode()
        special_tokens = self._special
        try:
            return self._merger.encode(
                decoded, allowed_special=special_tokens, disallowed_special=()
            )
        except ValueError:
            # tiktoken's pre-tokenizer fails on a run of about a million whitespace characters.
            return self._slow_tokenizer.encode(decoded, add_special_tokens=False).ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._token_array.take(ids.values)
        )
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def repaired(self, ids: list[int], chunk_boundaries: Iterable[int]) -> list[int]:
        """Return a full text's encoding from its chunks' concatenated ids and their boundaries.

        A window around each chunk boundary is re-encoded and widened by one word on each side
        until its ids stop changing. Window edges always fall where whitespace follows
        non-whitespace. No pre-token match spans or looks past such a position, so the ids outside
        the window are already correct.
        """
        result, cursor = [], 0
        for boundary in chunk_boundaries:
            if boundary <= cursor:
                continue
            start = boundary
            end = boundary
            window = []
            converged = False
            while not converged:
                left = self._word_end(ids, start, cursor)
                right = self._word_end(ids, end, len(ids))
                current = ids[left:start] + window + ids[end:right]
                window = self.encode(
                    b"".join([self._tokens[token_id] for token_id in current])
                )
                start = left
                end = right
                converged = window == current
            result += ids[cursor:start]
            result += window
            cursor = end
        return result + ids[cursor:]

    def _word_end(self, ids: list[int], start: int, limit: int) -> int:
        """Return the next word end from ``start`` towards ``limit``, or ``limit`` if none."""
        starts_with_space, ends_with_non_space = self._token_edges
        step = 1 if limit > start else -1
        for position in range(start + step, limit, step):
            if (
                starts_with_space[ids[position]]
                and ends_with_non_space[ids[position - 1]]
            ):
                return position
        return limit

    @cached_property
    def _token_edges(self) -> tuple[list[bool], list[bool]]:
        """Per-token flags: guaranteed to start with whitespace, guaranteed not to end with it."""
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        whitespace = characters[np.strings.isspace(characters)].tolist()
        space_last_bytes = {char.encode()[-1:] for char in whitespace}
        starts_with_space = [token[:1].isspace() for token in self._tokens]
        return starts_with_space, [
            token[-1:] not in space_last_bytes for token in self._tokens
        ]

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self._tokens, pa.binary())

    @cached_property
    def _slow_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _require_plain_byte_level(config: dict) -> None:
    """Reject tokenizers for which chunk boundary repair, or ranking merges by id, is not exact."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_plain_special_token, config["added_tokens"]))
    )
    if not is_plain:
        raise ConfigError(
            "the tokenizer must be a byte-level BPE that takes texts as they are"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ConfigError("the tokenizer's ids must rise in the order of its merges")


def _is_plain_special_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and token["content"].split() == [token["content"]]
