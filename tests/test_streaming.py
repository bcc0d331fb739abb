"""Streaming query tests, including replay of a batch that fails between write and checkpoint."""

from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from cupel import SilverRules
from cupel.sinks.table import Table
from cupel.streaming import intraday, layers, quality
from cupel.streaming.inputs import RAW_LINES_SCHEMA, read_parquet_stream
from tests.support import (
    EVENT_SCHEMA,
    parse_utc,
    crashing,
    make_event,
    events,
    files_of,
    frame,
    json_event,
    collect_sorted_rows,
)


@pytest.fixture
def play(spark, landing, reopen):
    """Provide a function that runs a streaming query over batches and returns the lakehouse.

    The second batch fails after it is written and is then replayed.
    """

    def run_batches(start_query, *batches):
        lake = reopen()
        for batch_index, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.parquet(f"{landing}/{uuid4().hex}")
            stream_df = read_parquet_stream(
                spark, str(landing), batch_df.schema.toDDL()
            )
            if batch_index == 1:
                with crashing(Table, "announce", StreamingQueryException):
                    start_query(lake, stream_df).awaitTermination()
                lake = reopen()
            start_query(lake, stream_df).awaitTermination()
        return lake

    return run_batches


def create_messages_df(spark, *rows):
    events_df = events(spark, *rows).selectExpr(
        "* EXCEPT (event_time)", "string(event_time)"
    )
    return events_df.withColumnsRenamed(
        {"_ingested_at": "delivered_at", "_source_file": "source_file"}
    )


def test_bronze_ingests_lines_exactly_once_and_preserves_undeclared_fields(spark, play):
    def create_lines_df(*lines):
        return frame(
            spark,
            RAW_LINES_SCHEMA,
            *[("a", 1, parse_utc("2024-02-01"), line) for line in lines],
        )

    first_df = create_lines_df(json_event("a"), " ")
    second_df = create_lines_df(json_event("b", coupon="x"))
    lake = play(layers.lines_to_bronze, first_df, second_df)
    bronze_rows = collect_sorted_rows(
        lake.bronze.read(), "event_id", "other_fields.coupon"
    )
    assert bronze_rows == [("a", None), ("b", "x")]


def test_silver_keeps_latest_delivery_regardless_of_arrival_order(spark, play):
    def start_query(lake, stream_df):
        rules = SilverRules(count_as="deliveries")
        return layers.stream_deliveries_to_silver(
            lake, stream_df, rules, refresh_gold=True
        )

    versions = [
        make_event("a", f"2024-01-0{day}", ingested=f"2024-02-0{day}")
        for day in (2, 3, 1)
    ]
    lake = play(start_query, *[events(spark, version) for version in versions])
    assert collect_sorted_rows(lake.silver.read(), "day(date)", "deliveries") == [
        (3, 3)
    ]
    assert collect_sorted_rows(lake.gold.read(), "day(event_date)", "event_count") == [
        (3, 1)
    ]


def test_messages_to_mart_deduplicates_by_delivery_time(spark, play):
    newer_df = create_messages_df(
        spark, make_event("a", amount=5, ingested="2024-02-02")
    )
    older_df = create_messages_df(
        spark, make_event("a", amount=100), make_event("b", amount=2)
    )
    lake = play(layers.messages_to_mart, newer_df, older_df)
    assert collect_sorted_rows(lake.revenue.read(), "total_revenue") == [(7,)]
    assert lake.bronze.read().count() == 3


def test_quality_windows_include_arbitrarily_late_rows(spark, play):
    first_df = create_messages_df(
        spark, make_event("a"), make_event("b", ingested="2030-01-01")
    )
    late_df = create_messages_df(
        spark, make_event(None, None, ingested="2024-02-01 03:59")
    )
    metrics_df = quality.get_monitor_table(
        play(quality.monitor_quality, first_df, late_df, late_df)
    ).read()
    assert collect_sorted_rows(metrics_df, "total", "invalid", "pct_valid") == [
        (1, 0, 100),
        (3, 2, 33.33),
    ]


def test_sliding_windows_count_distinct_users_across_batches_and_midnight(spark, play):
    after_midnight_df = events(
        spark,
        make_event("a", "2024-01-06", amount=1),
        make_event("b", "2030-01-01", amount=9),
    )
    before_midnight_df = events(spark, make_event("c", "2024-01-05 23:59", amount=2))
    no_revenue_df = events(spark, make_event("d", kind="view"))
    lake = play(
        intraday.report_intraday_revenue,
        after_midnight_df,
        before_midnight_df,
        no_revenue_df,
    )
    windows = collect_sorted_rows(intraday.get_intraday_table(lake).read())
    assert windows[0][:2] == (parse_utc("2024-01-05 20:00"), parse_utc("2024-01-06"))
    expected_metrics = [(1, 1, 2), *[(2, 1, 3)] * 7, (1, 1, 1), *[(1, 1, 9)] * 8]
    assert [window[3:6] for window in windows] == expected_metrics


def test_intraday_preserves_unaffected_partitions_and_compacts_loads(
    spark, play, monkeypatch
):
    monkeypatch.setattr(intraday, "BATCHES_PER_FOLD", 3)
    lake = play(
        intraday.report_intraday_revenue,
        events(spark, make_event("a", "2024-01-01 12:00")),
    )
    files_before = files_of(intraday.get_intraday_table(lake))
    play(
        intraday.report_intraday_revenue,
        events(spark, make_event("b", "2024-01-09 12:00")),
    )
    assert files_before < files_of(intraday.get_intraday_table(lake))

    lake = play(
        intraday.report_intraday_revenue,
        events(spark, make_event("c", "2024-01-09 12:00")),
    )
    assert len(files_of(lake.beside_events("gold", "revenue_slots"))) == 2
    windows = collect_sorted_rows(
        intraday.get_intraday_table(lake).read(),
        "day(window_date)",
        "transaction_count",
    )
    assert windows == [(1, 1)] * 8 + [(9, 2)] * 8


def test_query_with_trigger_interval_keeps_running(spark, lake, landing):
    stream_df = read_parquet_stream(spark, str(landing), EVENT_SCHEMA)
    query = layers.stream_deliveries_to_silver(
        lake, stream_df, every="100 milliseconds"
    )
    try:
        for expected_count, event_id in enumerate("ab", 1):
            events(spark, make_event(event_id)).coalesce(1).write.parquet(
                f"{landing}/{event_id}"
            )
            # The first call may return after a trigger that listed the directory before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert lake.silver.read().count() == expected_count
    finally:
        query.stop()
