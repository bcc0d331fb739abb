"""Tests for exact deduplication against the persisted digest index."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from cupel.llm.exact_dedup import DigestIndex
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_preserves_columns,
    make_documents_df,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), buckets=3)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, index):
    docs_df = make_documents_df(
        spark, (1, "a b"), (3, "a  b"), (2, "a\r\nb"), (4, "A b"), (5, "a b")
    )
    result_df = index.add(docs_df)
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert collect_sorted_rows(result_df.filter("doc_id = 3"), "text_sha256") == [
        (sha256(b"ab").hexdigest(),)
    ]


def test_add_prefers_indexed_documents_and_is_idempotent(spark, index, tmp_path):
    index.add(make_documents_df(spark, (9, "old text")))
    reopened = DigestIndex(spark, str(tmp_path / "index"), buckets=50)
    batch_df = make_documents_df(spark, (1, "old   text"), (2, "new text"))
    for _ in range(2):
        actual = collect_sorted_rows(
            reopened.add(batch_df), "doc_id", "keep_id", "kept"
        )
        assert actual == [(1, 9, False), (2, 2, True)]
    assert reopened.buckets == 3 and spark.read.parquet(index.location).count() == 2


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, index, tmp_path):
    index.add(make_documents_df(spark, *[(n, f"text {n}") for n in range(60)]))
    files = tmp_path.glob("index/*.parquet")
    digests_by_file = [pq.read_table(path)["digest"].to_pylist() for path in files]
    assert len(digests_by_file) == 3 and all(
        digests == sorted(digests) for digests in digests_by_file
    )
    with index.declared() as table:
        plan = get_physical_plan(
            index.unseen(spark.range(9).selectExpr("unhex(hex(id)) AS digest"), table)
        )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count(") Exchange") == 1 and "Python" not in plan


def test_handles_edge_case_documents(spark, index):
    docs_df = make_documents_df(
        spark, *EDGE_CASE_DOCUMENTS, (8, f"{LONG_TEXT}!"), (9, "a text without an id")
    )
    assert index.add(docs_df).count() == len(EDGE_CASE_DOCUMENTS) + 2
    deduplicated_df = index.keep_new(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
        (7,),
        (8,),
        (9,),
    ]
    assert_preserves_columns(deduplicated_df, docs_df)


def test_handles_empty_input(spark, index):
    assert (
        index.add(make_documents_df(spark)).isEmpty()
        and index.keep_new(make_documents_df(spark)).isEmpty()
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_digests(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start in (0, 30):
        index.add(
            make_documents_df(
                spark, *[(n, f"text {n}") for n in range(start, start + 30)]
            )
        )
    for _ in range(2):
        compacted = index.compacted(str(tmp_path / "new"), buckets=3)
        assert spark.read.parquet(compacted.location).count() == 60
    assert (
        spark.read.parquet(compacted.location)
        .select("_metadata.file_name")
        .distinct()
        .count()
        == 3
    )
    batch_df = make_documents_df(spark, (100, "text7"), (101, "text 59"), (102, "new"))
    assert collect_sorted_rows(compacted.add(batch_df), "doc_id", "keep_id") == [
        (100, 7),
        (101, 59),
        (102, 102),
    ]
