"""End-to-end tests of the five stages, on a synthetic corpus with content for each to remove."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    generate_text,
)
from tests.llm.test_tokenization import encode_full_text
from tests.support import collect_sorted_rows

ITEM, CLEAN, COPIED, HOST = (
    generate_text(seed, 12 if seed == 0 else 80) for seed in range(4)
)
TEST_DOCUMENTS = [
    (10, CLEAN),
    (11, COPIED),
    (12, f"{COPIED}\n"),
    (13, f"{COPIED} and so on"),
    (14, f"{HOST} {ITEM}."),
    (15, "12 345 -- 678"),
]


def write_tables(data_dir, rows):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(["xx" if doc_id else None for doc_id, _ in rows], pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    conflicting_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["mine"] * len(rows), pa.string())
    )
    pq.write_table(
        pa.table(columns | conflicting_columns), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    tokens = corpus_pipeline.run(
        spark, write_tables(tmp_path, [*EDGE_CASE_DOCUMENTS, *TEST_DOCUMENTS])
    )
    actual = collect_sorted_rows(tokens, "doc_id", "token_ids")
    assert [doc_id for doc_id, _ in actual] == [None, 4, 5, 6, 7, 7, 10, 12, 14]
    texts = {6: LONG_TEXT, 10: CLEAN, 12: f"{COPIED}\n", 14: f"{HOST} ."}
    assert all(
        ids == encode_full_text(texts[doc_id])
        for doc_id, ids in actual
        if doc_id in texts
    )


def test_removing_benchmark_passages_updates_n_chars(spark, tmp_path):
    data_dir = write_tables(tmp_path, [*TEST_DOCUMENTS, (None, None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned_df = corpus_pipeline.remove_benchmark_passages(spark, docs, data_dir)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned_df, "n_chars <=> length(text)") == [(True,)] * (
        len(TEST_DOCUMENTS) + 1
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).isEmpty()
