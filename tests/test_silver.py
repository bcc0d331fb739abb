"""Tests for merging deliveries into Silver and rolling them back."""

import json
import logging
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel import Feed, SilverRules
from cupel.plans import bronze, silver
from cupel.plans.event_index import BUCKET_ROWS_SETTING, BUCKETS_SETTING, EventIndex
from cupel.plans.imports import import_silver
from cupel.plans.silver import SilverCounts
from cupel.sinks.progress import ProgressLog
from cupel.sinks.writer import TableWriter
from tests.support import (
    parse_utc,
    crashing,
    append_to_bronze,
    make_event,
    events,
    files_of,
    get_table_path,
    frame,
    json_event,
    overridden,
    collect_sorted_rows,
    store,
    write_file,
)


def read_silver_rows(lake, *extra_columns):
    return collect_sorted_rows(
        lake.silver.read(), "event_id", "day(date)", *extra_columns
    )


def test_warns_and_writes_nothing_when_bronze_is_missing(lake, caplog):
    assert silver.transform(lake) == SilverCounts()
    assert "does not exist" in caplog.text and not lake.silver.exists()


def test_quality_metrics_are_logged_as_json_before_deduplication(lake, caplog):
    caplog.set_level(logging.INFO, "cupel")
    append_to_bronze(lake, make_event("a"), make_event("a"), make_event(None))
    assert silver.transform(lake) == SilverCounts(read=3, rejected=1, written=1)
    assert silver.transform(lake) == SilverCounts()
    [log_message] = [
        record.message for record in caplog.records if record.name == "cupel.quality"
    ]
    expected_metrics = {"total": 3, "invalid": 1, "pct_valid": 66.67}
    assert json.loads(log_message) == {
        "metric": "data_quality",
        "table": "events",
        **expected_metrics,
    }


def test_columns_are_cast_before_validation(spark, lake):
    schema = "event_id string, event_time string, _ingested_at timestamp"
    now = parse_utc("2024-02-01")
    store(
        lake.bronze, frame(spark, schema, ("a", "2024-01-05", now), ("b", "soon", now))
    )
    assert (
        silver.transform(lake, SilverRules(types={"event_time": "timestamp"})).rejected
        == 1
    )
    assert read_silver_rows(lake) == [("a", 5)]


def test_correction_moves_event_between_partitions_without_changing_other_rows(
    lake, reopen
):
    append_to_bronze(
        lake,
        make_event("a", "2024-01-01"),
        make_event("b", "2024-01-02"),
        make_event("c", "2024-01-03"),
    )
    silver.transform(lake, now=parse_utc("2024-03-01"))
    unaffected_file = max(files_of(lake.silver))
    append_to_bronze(
        lake,
        make_event("a", "2024-01-02", ingested="2024-02-02"),
        make_event("c", "2024-01-03"),
    )
    assert silver.transform(lake, now=parse_utc("2024-03-09")).written == 1
    assert read_silver_rows(reopen(), "day(_silver_processed_at)") == [
        ("a", 2, 9),
        ("b", 2, 1),
        ("c", 3, 1),
    ]
    assert unaffected_file in files_of(lake.silver)
    assert not (get_table_path(lake.silver) / "date=2024-01-01").exists()


@pytest.mark.parametrize("days", list(permutations([1, 2, 3]))[1::2])
def test_merges_are_order_independent(lake, days):
    for day in days:
        append_to_bronze(
            lake, make_event("a", f"2024-01-0{day}", ingested=f"2024-02-0{day}")
        )
        silver.transform(lake, SilverRules(count_as="deliveries"))
    assert read_silver_rows(lake, "deliveries") == [("a", 3, 3)]


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (ProgressLog, "begin"),
        (TableWriter, "_store"),
        (TableWriter, "_drop"),
        (ProgressLog, "record"),
        (EventIndex, "add"),
    ],
)
def test_merge_can_be_retried_after_failure_at_any_step(lake, reopen, owner, step):
    rules = SilverRules(count_as="deliveries")
    append_to_bronze(lake, make_event("a", "2024-01-01"), make_event("b", "2024-01-02"))
    silver.transform(lake, rules)
    append_to_bronze(lake, make_event("a", "2024-01-02", ingested="2024-02-02"))
    with crashing(owner, step):
        silver.transform(lake, rules)
    silver.transform(reopen(), rules)
    assert read_silver_rows(reopen(), "deliveries") == [("a", 2, 2), ("b", 2, 1)]
    if owner is EventIndex:
        append_to_bronze(
            lake := reopen(), make_event("a", "2024-01-03", ingested="2024-02-03")
        )
        silver.transform(lake, rules)
        assert read_silver_rows(lake, "deliveries") == [("a", 3, 3), ("b", 2, 1)]


def test_index_bucket_count_increases_as_silver_grows(spark, lake):
    index_table = SilverRules().index_of(lake).table
    bucket_counts = []
    correction = make_event("e7", "2024-01-09", ingested="2024-02-02")
    with overridden(spark, {BUCKETS_SETTING: 1, BUCKET_ROWS_SETTING: 5}):
        for batch in (
            [make_event("a")],
            [make_event(f"e{n}") for n in range(19)],
            [correction],
        ):
            append_to_bronze(lake, *batch)
            silver.transform(lake)
            bucket_counts.append(index_table.position("buckets"))
    rows = read_silver_rows(lake)
    assert bucket_counts == [1, 1, 4] and len(rows) == 20 and ("e7", 9) in rows


def test_single_row_merge_scans_under_ten_percent_of_silver(spark, lake):
    existing_events = [
        make_event(f"e{n}", f"2024-01-{1 + n % 25:02}") for n in range(2000)
    ]
    with overridden(spark, {BUCKETS_SETTING: 32}):
        import_silver(lake, events(spark, *existing_events))
    index_table = SilverRules().index_of(lake).table
    [(bucket,)] = collect_sorted_rows(
        index_table.read().filter("event_id = 'e0'"), "id_bucket"
    )

    # Corrupt all files outside the event's index bucket and date partition to verify pruning.
    readable_row_count, original_contents = 0, {}
    for table, partition_prefix in (
        (index_table, f"id_bucket={bucket}/"),
        (lake.silver, "date=2024-01-01/"),
    ):
        for file_name in files_of(table):
            path = get_table_path(table) / file_name
            if file_name.startswith(partition_prefix):
                readable_row_count += pq.read_metadata(path).num_rows
            else:
                original_contents[path] = path.read_bytes()
                path.write_bytes(bytes(len(original_contents[path])))
    append_to_bronze(lake, make_event("e0", "2024-01-31", ingested="2024-02-02"))
    assert silver.transform(lake).written == 1 and readable_row_count < 2000 / 10

    for path, content in original_contents.items():
        path.write_bytes(content)
    merged_rows = read_silver_rows(lake)
    assert merged_rows[0] == ("e0", 31) and len(merged_rows) == 2000


def test_rollback_restores_or_deletes_events_and_persists_after_rebuild(lake):
    bad_load_kwargs = {"ingested": "2024-02-02"}
    rollback_range = (parse_utc("2024-02-02"), parse_utc("2024-02-03"))
    append_to_bronze(lake, make_event("restored", "2024-01-01"))
    append_to_bronze(
        lake,
        *[
            make_event(event_id, "2024-01-02", **bad_load_kwargs)
            for event_id in ("restored", "deleted", "later")
        ],
    )
    append_to_bronze(lake, make_event("later", "2024-01-03", ingested="2024-02-03"))
    silver.transform(lake)

    outcomes = collect_sorted_rows(
        silver.roll_back(lake, *rollback_range), "event_id", "outcome"
    )
    assert outcomes == [("deleted", "deleted"), ("restored", "restored")]
    assert (
        read_silver_rows(lake) == [("later", 3), ("restored", 1)]
        and lake.bronze.read().count() == 5
    )

    files_before = files_of(lake.silver)
    assert (
        silver.roll_back(lake, *rollback_range).isEmpty()
        and files_of(lake.silver) == files_before
    )
    silver.rebuild(lake)
    assert read_silver_rows(lake) == [("later", 3), ("restored", 1)]


def test_stale_delivery_with_missing_columns_preserves_existing_values(spark, lake):
    existing_df = events(spark, make_event("a", ingested="2024-02-09")).withColumn(
        "region", F.lit("north")
    )
    import_silver(lake, existing_df)
    append_to_bronze(lake, make_event("a"))
    silver.transform(lake, SilverRules(count_as="deliveries"))
    assert read_silver_rows(lake, "region", "deliveries") == [("a", 5, "north", 2)]


def test_source_columns_do_not_collide_with_internal_names(lake, landing):
    column_names = [
        "source",
        "stored",
        "leaving",
        "outcome",
        "count",
        "record",
        "value",
    ]
    for day in (1, 2):
        write_file(
            landing, f"{day}.json", json_event("a", **dict.fromkeys(column_names, day))
        )
        bronze.ingest(lake, Feed(str(landing)), now=parse_utc(f"2024-02-0{day}"))
        silver.transform(lake)
        assert collect_sorted_rows(lake.silver.read(), *column_names) == [
            (day,) * len(column_names)
        ]
    silver.roll_back(lake, parse_utc("2024-02-02"), parse_utc("2024-02-03"))
    assert collect_sorted_rows(lake.silver.read(), *column_names) == [
        (1,) * len(column_names)
    ]
