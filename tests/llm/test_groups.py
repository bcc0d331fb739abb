"""Tests for group aggregates under data skew, where one key holds a third of all rows."""

from collections import Counter

from pyspark.sql import functions as F

from cupel.llm.groups import document_key, select_documents, with_group_aggregates
from cupel.scratch import materialize
from cupel.session import clone_session
from tests.llm.corpus import make_documents_df
from tests.support import overridden, get_physical_plan, collect_sorted_rows


def test_skewed_group_is_spread_across_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    ids_df = clone_session(spark, settings).range(9000)
    skewed_df = ids_df.selectExpr("greatest(id, 2999) AS key", "id")
    result_df = with_group_aggregates(
        skewed_df, "key", "id", F.count("*").alias("size")
    )
    actual = collect_sorted_rows(result_df, "spark_partition_id()", "size")
    assert Counter(size for _, size in actual) == {3000: 3000, 1: 6000}
    assert max(Counter(partition_id for partition_id, _ in actual).values()) < 450


def test_select_documents_shuffles_text_once(spark):
    docs_df = make_documents_df(spark, (1, "wanted"), (1, "wanted"), (2, "other"))
    keys_df = materialize(
        docs_df.filter("doc_id = 1").select(document_key().alias("document"))
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        selected_df = select_documents(docs_df, keys_df)
        assert get_physical_plan(selected_df).count(") Exchange") == 2
    assert collect_sorted_rows(selected_df, "doc_id", "text") == [(1, "wanted")]
