"""Tests for chunked BPE encoding against full-text encoding by the ``tokenizers`` library."""

import os
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.errors import ConfigError
from cupel.llm.byte_bpe import load_vocabulary
from cupel.llm.chunking import chunk_by_content
from cupel.llm.tokenization import ChunkCacheConfig, CorpusTokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import frame, collect_sorted_rows

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(TOKENIZER_PATH)
BPE = load_vocabulary(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85 　'slé1.漢😀",
    "  ",
    "'ll",
    " the",
    "ation",
    "<|endoftext|>",
]


def encode_full_text(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    st.sets(st.integers(1, 60)),
)
def test_repairs_tokens_at_arbitrary_chunk_boundaries(text, split_offsets):
    bounds = sorted(
        {0, len(text), *(offset for offset in split_offsets if offset < len(text))}
    )
    chunks = [
        BPE.encode(text[a:b].encode()) for a, b in zip(bounds, bounds[1:], strict=False)
    ]
    token_offsets = accumulate(map(len, chunks[:-1]))
    assert BPE.repaired(
        [token_id for ids in chunks for token_id in ids], token_offsets
    ) == encode_full_text(text)


def test_content_defined_chunking_is_shift_resistant():
    passage = generate_text("shared", 400).replace("e", "é")
    texts = [passage, None, f"{generate_text('before', 33)} {passage} and after"]
    passage_chunks, null_chunks, embedded_chunks = chunk_by_content(
        pa.array(texts), mean_bytes=64
    )
    assert (
        null_chunks == []
        and "".join(chunk.decode() for chunk in embedded_chunks) == texts[2]
    )
    assert len(passage_chunks) > 10 and set(passage_chunks[2:-1]) <= set(
        embedded_chunks
    )


@pytest.mark.parametrize("max_bytes", [0, 500, 1 << 20])
def test_edge_case_and_shared_texts_match_full_text_encoding_and_round_trip(
    spark, max_bytes
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (8, "漢字" * 20_000),
        (9, "x" * 30_000 + "<|endoftext|>" * 300),
    ]
    rows += [
        (10 + n, f"{generate_text(n, n)} {generate_text('shared', 300)}")
        for n in range(4)
    ]
    docs = make_documents_df(spark, *rows).repartition(3)
    tokenizer = CorpusTokenizer(
        spark, TOKENIZER_PATH, ChunkCacheConfig(mean_bytes=64, max_bytes=max_bytes)
    )
    result = tokenizer.encode(docs).withColumn("text", tokenizer.decode("token_ids"))
    assert collect_sorted_rows(result) == sort_rows(
        (n, encode_full_text(text), text or "") for n, text in rows
    )


def test_caches_only_repeated_chunks(spark):
    repeated_text = generate_text("twice", 200)
    unique_text = generate_text("once", 200)
    docs = make_documents_df(
        spark, (1, repeated_text), (2, unique_text), (3, repeated_text)
    ).repartition(3)
    cached_chunks = CorpusTokenizer(
        spark, TOKENIZER_PATH, ChunkCacheConfig(mean_bytes=64)
    ).shared_chunks(docs)
    assert len(cached_chunks) == len(chunk_by_content(pa.array([repeated_text]), 64)[0])


def test_encodes_very_long_whitespace_run():
    text = "a" + "\n" * 1_200_000 + "b"
    assert BPE.encode(text.encode()) == encode_full_text(text)


def test_decodes_partial_utf8_character_and_null(spark):
    partial_ids = encode_full_text("😀")[:1]
    ids_df = frame(spark, "ids array<int>", (partial_ids,), (None,))
    decoded_df = ids_df.select(CorpusTokenizer(spark, TOKENIZER_PATH).decode("ids"))
    assert collect_sorted_rows(decoded_df) == [("",), (WHOLE.decode(partial_ids),)]


def test_handles_empty_input(spark):
    assert (
        CorpusTokenizer(spark, TOKENIZER_PATH)
        .encode(make_documents_df(spark))
        .isEmpty()
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ConfigError):
        CorpusTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
