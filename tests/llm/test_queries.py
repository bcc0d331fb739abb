"""Tests for each query on the sample tables, against SQL, brute force or held-out labels."""

import struct
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cupel.llm import queries
from tests.llm.corpus import load_sample_documents
from tests.llm.test_near_dedup import expected_groups
from tests.llm.test_tokenization import encode_full_text
from tests.support import assert_matches_sql, collect_sorted_rows

SQL_BY_QUERY = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.benchmark_leaks: queries.BENCHMARK_LEAKS_SQL,
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
}


@pytest.fixture
def tables(data_root):
    return f"{data_root}/sf0.01"


def held_out_fraction(result, labels_df, condition):
    held_out_df = result.filter("held_out").join(labels_df, "doc_id")
    return held_out_df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, tables):
    result = queries.language_model_scores(spark, tables)
    folds = collect_sorted_rows(result, "doc_id", "held_out")
    assert all(held_out == (zlib.crc32(b"%d" % n) % 7 == 2) for n, held_out in folds)
    gain = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert result.filter("held_out").agg(gain).first()[0] > 0.1


def test_tokens_match_full_text_encoding(spark, data_root, tables):
    expected = []
    for doc_id, text in sorted(load_sample_documents(data_root, "sf0.01")):
        ids = encode_full_text(text)
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode())
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert collect_sorted_rows(queries.token_round_trip(spark, tables)) == expected


def test_pseudonymization_changes_only_documents_with_pii(spark, data_root, tables):
    before = dict(load_sample_documents(data_root, "sf0.01"))
    after = collect_sorted_rows(
        queries.pseudonymized_documents(spark, tables), "doc_id", "text", "n_replaced"
    )
    assert len(after) == len(before) and any(count for *_, count in after)
    for doc_id, text, count in after:
        assert len(text) == len(before[doc_id]) and (text != before[doc_id]) == (
            count > 0
        )
        assert count or "@" not in text


def test_near_duplicates_match_brute_force(spark, data_root, tables):
    expected = expected_groups(load_sample_documents(data_root, "sf0.01"))
    assert collect_sorted_rows(queries.near_duplicates(spark, tables)) == expected


def test_language_id_accuracy_on_held_out_documents(spark, tables):
    labels_df = spark.read.parquet(f"{tables}/documents.parquet")
    result = queries.document_languages(spark, tables)
    assert held_out_fraction(result, labels_df, "lang_pred = lang") > 0.95


def test_quality_classifier_accuracy_on_held_out_documents(spark, tables):
    labels_df = spark.read.parquet(f"{tables}/labels.parquet")
    assert (
        held_out_fraction(
            queries.quality_scores(spark, tables), labels_df, "predicted = quality"
        )
        > 0.9
    )
