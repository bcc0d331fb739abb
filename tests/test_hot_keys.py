"""Brute-force comparison tests for operators that must spread hot keys across tasks."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cupel.operators.running import exact_percentiles, with_running_sum
from cupel.operators.skew import HOT_KEY_THRESHOLD_SETTING, join_lookup
from cupel.queries import finance, history, quality, raw_feed, users
from cupel.sinks.files import FILE_SIZE_SETTING
from tests.support import (
    assert_matches_sql,
    files_of,
    frame,
    overridden,
    collect_sorted_rows,
    store,
)
from tests.test_queries import SQL_BY_QUERY


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and treat any key with two or more rows as hot."""
    with overridden(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_THRESHOLD_SETTING: 1},
    ):
        yield


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = frame(
        spark, "key int, n int", *[(key, n) for key in (None, 1, 2) for n in (1, 1, 2)]
    )
    df = df.union(frame(spark, "key int, n int", (3, 1)))
    lookup_df = frame(
        spark, "key bigint, name string", (None, "none"), (1, "hot"), (3, "cold")
    )
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, hot):
    df = spark.range(9000).selectExpr(f"if(id < 3000, {hot}, id) AS key", "id")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
    }
    with overridden(spark, shuffle_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        row_counts = Counter(
            partition_id
            for partition_id, _ in collect_sorted_rows(
                joined_df, "spark_partition_id()", "count"
            )
        )
    assert (
        row_counts.total() == 9000
        and len(row_counts) == 32
        and max(row_counts.values()) < 900
    )


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(30000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 20) AS day"
    )
    with overridden(
        spark, {FILE_SIZE_SETTING: "40k", "spark.sql.shuffle.partitions": 200}
    ):
        file_counts = Counter(
            name.split("/")[0] for name in files_of(store(lake.silver, df, "day"))
        )
    assert file_counts.pop("day=0") > 1 and set(file_counts.values()) == {1}


def test_running_sum_accumulates_across_chunks(spark):
    df = spark.range(600).selectExpr("id", "if(id < 500, NULL, 'other') AS key")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = collect_sorted_rows(
            with_running_sum(df, ["key"], ["id"], F.col("id"), "sum"), "id", "sum"
        )
    expected = [*accumulate(range(500)), *accumulate(range(500, 600))]
    assert actual == list(enumerate(expected))


def test_percentiles_are_exact_across_blocks(spark):
    counts = [("a", value * 1000, 1 + value % 3) for value in range(-50, 50)]
    values = [value for _, value, count in counts for _ in range(count)]
    percentiles = {"low": 1, "middle": 50, "top": 100}
    counts_df = frame(spark, "key string, value long, count long", *counts)
    result_df = exact_percentiles(counts_df, ["key"], "value", percentiles)
    expected = [
        values[-(-len(values) * percent // 100) - 1] for percent in percentiles.values()
    ]
    assert collect_sorted_rows(result_df) == [("a", *expected)]


@pytest.mark.parametrize(
    "query",
    [
        finance.payment_chain_roots,
        finance.refund_matching,
        history.silver_rollback_loads,
        quality.duplicate_delivery_audit,
        quality.silver_constraint_checks,
        raw_feed.resent_file_detection,
        users.user_sessions,
    ],
    ids=lambda query: query.__name__,
)
def test_salting_does_not_change_query_results(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
