"""Unit tests for validation, deduplication, the daily summary and revenue mart metrics."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.events import DELIVERY_ORDER
from cupel.operators.dedup import get_latest_valid_events, get_latest_per_key
from cupel.operators.revenue import daily_revenue
from cupel.operators.summary import daily_summary
from cupel.operators.validation import (
    filter_invalid_rows,
    report_quality,
    filter_valid_rows,
)
from tests.support import (
    make_event,
    events,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)

NULLABLE_SMALL_INTS = st.none() | st.integers(0, 2)


def test_splits_input_into_valid_and_invalid_rows(spark):
    df = events(
        spark,
        make_event("e1"),
        make_event(""),
        make_event(None),
        make_event("e3", None),
        make_event(None, None),
    )
    assert collect_sorted_rows(filter_valid_rows(df), "event_id") == [("",), ("e1",)]
    missing_fields = collect_sorted_rows(filter_invalid_rows(df), "missing_fields")
    assert missing_fields == [("event_id",), ("event_id,event_time",), ("event_time",)]
    assert filter_valid_rows(df, required=[]).count() == 5


def test_nan_is_not_treated_as_missing(spark):
    assert (
        filter_valid_rows(frame(spark, "x double", (float("nan"),)), ["x"]).count() == 1
    )


def test_percent_valid(spark):
    def compute_pct_valid(total_count, invalid_count):
        df = spark.range(total_count).select(
            F.when(F.col("id") >= invalid_count, 1).alias("key")
        )
        return report_quality(df, "events", ["key"]).pct_valid

    assert [
        compute_pct_valid(1000, 23),
        compute_pct_valid(20000, 19799),
        compute_pct_valid(0, 0),
    ] == [97.7, 1.01, 0]


def test_deduplication_keeps_latest_valid_delivery(spark):
    df = events(
        spark,
        make_event("a", amount=10, ingested="2024-02-01 10:00"),
        make_event("a", amount=20, ingested="2024-02-01 12:00"),
        make_event("a", None, amount=30, ingested="2024-02-01 14:00"),
        make_event("b", amount=5),
    )
    assert collect_sorted_rows(get_latest_valid_events(df), "event_id", "amount") == [
        ("a", 20),
        ("b", 5),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS)),
    st.integers(1, 4),
)
def test_deduplication_is_independent_of_row_order_and_partitioning(
    spark, rows, num_partitions
):
    sorted_rows = sorted(
        rows, key=lambda row: [-1 if value is None else value for value in row]
    )
    repartitioned_df = frame(spark, "key int, rank int, other int", *rows).repartition(
        num_partitions
    )
    expected = list({row[0]: row for row in sorted_rows}.values())
    assert (
        collect_sorted_rows(get_latest_per_key(repartitioned_df, ["key"], ["rank"]))
        == expected
    )


def test_deduplication_preserves_map_columns(spark):
    df = events(spark, make_event("a", device="x"), make_event("a", device="y"))
    df = df.withColumn("extra", F.create_map(F.lit("device"), "device_id")).drop(
        "device_id"
    )
    assert collect_sorted_rows(
        get_latest_per_key(df, ["event_id"], DELIVERY_ORDER), "extra.device"
    ) == [("y",)]


def test_summary_groups_by_date_and_exact_event_type(spark):
    df = events(
        spark,
        make_event("a", amount=100),
        make_event("b", amount=200),
        make_event("c", user=2),
        make_event("d", kind="refund", amount=-50, user=None),
        make_event("e", kind=None),
        make_event("f", "2024-01-06", amount=150),
    )
    metric_columns = "event_count", "unique_users", "total_amount", "avg_amount"
    assert collect_sorted_rows(
        daily_summary(df), "day(event_date)", "event_type", *metric_columns
    ) == [
        (5, None, 1, 1, None, None),
        (5, "purchase", 3, 2, 300, 150),
        (5, "refund", 1, 0, -50, -50),
        (6, "purchase", 1, 1, 150, 150),
    ]


def test_summary_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(
        daily_summary(spark.read.parquet(f"{odd_dir}/silver_events.parquet"))
    )
    assert "Output [5]" in plan and "note" not in plan


def test_rolling_revenue_uses_seven_row_window_and_month_to_date_resets(spark):
    days = [date(2024, 1, day) for day in (25, 26, 28, 29, 31)]
    days += [date(2024, 2, day) for day in (1, 5, 6)]
    rows = [
        make_event(str(day), str(day), None, amount=10 * n)
        for n, day in enumerate(days, 1)
    ]
    mart_df = daily_revenue(
        daily_summary(events(spark, *rows, make_event("v", kind="view", amount=1)))
    )
    _, revenue_7d, revenue_mtd, revenue_per_user = zip(
        *collect_sorted_rows(
            mart_df, "event_date", "revenue_7d", "revenue_mtd", "revenue_per_user"
        ),
        strict=True,
    )
    assert revenue_7d == (10, 30, 60, 100, 150, 210, 280, 350)
    assert revenue_mtd == (10, 30, 60, 100, 150, 60, 130, 210)
    assert set(revenue_per_user) == {None}
