"""BPE encoding and decoding of a corpus, with a cache for repeated passages.

Texts are split into content-defined chunks. Spark counts chunk digests across the corpus, encodes
each repeated chunk once, and broadcasts those encodings. Each document's chunk token ids are then
concatenated and repaired at the chunk boundaries, which exactly matches encoding the full text.
Only digests and one copy per task of each repeated chunk are shuffled, never the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.byte_bpe import load_vocabulary
from cupel.llm.chunking import chunk_by_content
from cupel.llm.ranking import select_top_within_budget
from cupel.llm.tasks import Batches, make_batch_udf, map_batches, make_struct_array
from cupel.llm.words import prefix_sums
from cupel.scratch import materialize, scratch_folder


@dataclass(frozen=True)
class ChunkCacheConfig:
    """Chunk size and size limits for the broadcast cache of repeated chunks.

    Chunks that save the most work are cached first. Those that do not fit are encoded once per
    batch that contains them, which produces the same token ids.

    Attributes:
        mean_bytes: the target chunk size. Smaller chunks repeat more often but add boundaries.
        max_chunks: the maximum number of chunks to broadcast.
        max_bytes: the maximum total text size of the broadcast chunks.
    """

    mean_bytes: int = 512
    max_chunks: int = 1 << 17
    max_bytes: int = 32 << 20


class CorpusTokenizer:
    """Encodes and decodes text using a byte-level BPE file from the ``tokenizers`` library."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cache_config: ChunkCacheConfig = ChunkCacheConfig(),
    ) -> None:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        load_vocabulary(definition)
        self._spark, self._reuse = spark, cache_config
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for each row's full text, adding no special tokens.

        A null or empty text gives no tokens, and invalid UTF-8 is replaced with U+FFFD. Document
        ids are passed through unchanged, so they may be duplicated or null.
        """
        encode_udf = make_batch_udf(self._spark, self._encoder(docs), "array<int>")
        return docs.select(
            "doc_id", encode_udf(F.make_valid_utf8("text")).alias("token_ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but also decode the ids to ``decoded_text`` in the same Python worker.

        ``packed_ids`` holds the ids as little-endian 32-bit integers, as stored in training files.
        """
        round_trip_fn = partial(
            _round_trip_batch, self._encoder(docs), self._definition
        )
        schema = "token_ids array<int>, packed_ids binary, decoded_text string"
        result = make_batch_udf(self._spark, round_trip_fn, schema)(
            F.make_valid_utf8("text")
        )
        return docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a column of token ids, keeping special tokens. A null array gives empty text."""
        decode_fn = partial(_decode_batch, self._definition)
        return make_batch_udf(self._spark, decode_fn, "string")(token_ids)

    def shared_chunks(self, docs: DataFrame) -> dict[bytes, bytes]:
        """Return packed token ids by digest for the repeated chunks that fit in the cache."""
        texts = docs.select(F.make_valid_utf8("text").alias("text"))
        config = self._reuse
        list_chunks = partial(_list_chunks, config.mean_bytes)
        chunks = map_batches(texts, list_chunks, "digest binary, size bigint")
        repeated = chunks.groupBy("digest", "size").count().filter("count > 1")
        bytes_saved = (F.col("count") - 1) * F.col("size")
        cost = F.greatest(
            "size", F.lit(math.ceil(config.max_bytes / config.max_chunks))
        )
        with scratch_folder(self._spark) as scratch:
            top_chunks = select_top_within_budget(
                materialize(repeated, scratch), bytes_saved, cost, config.max_bytes
            )
            top_digests = top_chunks.toArrow()["digest"]

        broadcast_digests = self._spark.sparkContext.broadcast(
            frozenset(top_digests.to_pylist())
        )
        select_chunks = partial(_select_chunks, broadcast_digests, config.mean_bytes)
        selected = map_batches(
            texts, select_chunks, "digest binary, chunk binary"
        ).distinct()
        encode_udf = make_batch_udf(
            self._spark, partial(_encode_chunks, self._definition), "binary"
        )
        encoded = selected.select("digest", encode_udf("chunk")).toArrow()
        return dict(
            zip(*(column.to_pylist() for column in encoded.columns), strict=True)
        )

    def _encoder(self, docs: DataFrame) -> Callable[[pa.Array], pa.Array]:
        chunk_cache = self._spark.sparkContext.broadcast(self.shared_chunks(docs))
        return partial(
            _encode_batch, self._definition, chunk_cache, self._reuse.mean_bytes
        )


def _digest(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def _list_chunks(mean_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        chunks = [
            chunk
            for text in chunk_by_content(batch["text"], mean_bytes)
            for chunk in text
        ]
        digests = pa.array(map(_digest, chunks), pa.binary())
        yield pa.record_batch(
            {"digest": digests, "size": pa.array(map(len, chunks), pa.int64())}
        )


def _select_chunks(
    wanted: Broadcast[frozenset], mean_bytes: int, batches: Batches
) -> Batches:
    """Yield the partition's first occurrence of each chunk whose digest is in ``wanted``."""
    remaining = set(wanted.value)
    for batch in batches:
        texts = chunk_by_content(batch["text"], mean_bytes)
        chunks_by_digest = {_digest(chunk): chunk for text in texts for chunk in text}
        matched = sorted(remaining.intersection(chunks_by_digest))
        remaining.difference_update(matched)
        chunks = pa.array([chunks_by_digest[digest] for digest in matched], pa.binary())
        yield pa.record_batch(
            {"digest": pa.array(matched, pa.binary()), "chunk": chunks}
        )


def _encode_chunks(definition: Broadcast[str], chunks: pa.Array) -> pa.Array:
    bpe = load_vocabulary(definition.value)
    packed = [
        np.array(bpe.encode(chunk), bpe.id_type).tobytes()
        for chunk in chunks.to_pylist()
    ]
    return pa.array(packed, pa.binary())


def _encode_batch(
    definition: Broadcast[str], known: Broadcast[dict], mean_bytes: int, texts: pa.Array
) -> pa.Array:
    bpe = load_vocabulary(definition.value)
    broadcast_cache = known.value
    batch_cache: dict[bytes, list[int]] = {}
    encoded = [np.empty(0, np.int32)]
    for chunks in chunk_by_content(texts, mean_bytes):
        ids, boundaries = [], []
        for chunk in chunks:
            if chunk not in batch_cache:
                packed = broadcast_cache.get(_digest(chunk))
                batch_cache[chunk] = (
                    np.frombuffer(packed, bpe.id_type).tolist()
                    if packed
                    else bpe.encode(chunk)
                )
            boundaries.append(len(ids))
            ids += batch_cache[chunk]
        encoded.append(np.fromiter(bpe.repaired(ids, boundaries), np.int32))
    offsets = prefix_sums([len(ids) for ids in encoded[1:]])
    return pa.ListArray.from_arrays(offsets, np.concatenate(encoded))


def _decode_batch(definition: Broadcast[str], token_ids: pa.Array) -> pa.Array:
    return load_vocabulary(definition.value).decode(token_ids)


def _round_trip_batch(
    encode: Callable[[pa.Array], pa.Array], definition: Broadcast[str], texts: pa.Array
) -> pa.Array:
    token_ids = encode(texts)
    packed = [ids.values.to_numpy().astype("<u4").tobytes() for ids in token_ids]
    return make_struct_array(
        token_ids=token_ids,
        packed_ids=pa.array(packed, pa.binary()),
        decoded_text=_decode_batch(definition, token_ids),
    )
