"""Tests for exactly-once ingestion of raw files into Bronze."""

import json
import logging
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel import Feed, Lakehouse
from cupel.errors import IncompatibleSchemaError, MissingColumnError
from cupel.plans import bronze, quarantine, silver
from cupel.sinks.progress import ProgressLog
from cupel.sinks.table import Table
from cupel.sinks.writer import TableWriter
from cupel.sources import listing
from cupel.sources.feed import FORMATS
from tests.support import (
    assert_data_skipping,
    parse_utc,
    crashing,
    append_to_bronze,
    make_event,
    files_of,
    json_event,
    collect_sorted_rows,
    write_file,
)


@pytest.fixture
def feed(landing):
    return Feed(str(landing))


def test_ingest_adds_metadata_and_partitions_by_utc_date(lake, landing, feed, caplog):
    caplog.set_level(logging.INFO, "cupel")
    lines = json_event("a", "2025-01-01T23:30:00-05:00"), json_event("b", "not a time")
    write_file(landing, "api/a.json", *lines)
    assert bronze.ingest(lake, feed, now=parse_utc("2025-02-01")) == 2
    assert collect_sorted_rows(
        lake.bronze.read(), "event_id", "date", "_ingested_at", "_source_file"
    ) == [
        ("a", date(2025, 1, 2), parse_utc("2025-02-01"), "api/a.json"),
        ("b", None, parse_utc("2025-02-01"), "api/a.json"),
    ]
    assert min(files_of(lake.bronze)).startswith("date=2025-01-02/")
    assert "wrote 2 rows" in caplog.text


def test_ingest_preserves_unparseable_text(lake, landing, feed):
    # The truncated line is synthetic test data.
    write_file(
        landing, "a.json", json_event("a"), json_event("b", "soon"), '{"event_id": "c'
    )
    bronze.ingest(lake, feed)
    unparsed = collect_sorted_rows(
        lake.bronze.read(), "_unparsed_time", "_unparsed_line"
    )
    assert unparsed == [(None, None), (None, '{"event_id": "c'), ("soon", None)]


def test_ingest_loads_only_new_files_regardless_of_mtime(lake, reopen, landing, feed):
    assert bronze.ingest(lake, feed) == 0 and not lake.bronze.exists()
    write_file(landing, "a.json", json_event("a"))
    bronze.ingest(lake, feed)
    os.utime(write_file(landing, "copy of a.json", json_event("a")), (10**9, 10**9))
    assert bronze.ingest(reopen(), feed) == 1
    files_before = files_of(lake.bronze)
    assert bronze.ingest(reopen(), feed) == 0
    assert files_of(lake.bronze) == files_before and reopen().bronze.read().count() == 2


@pytest.mark.parametrize(
    ("owner", "step"),
    [(bronze, "store_load"), (ProgressLog, "record"), (Table, "announce")],
)
def test_retry_after_failure_does_not_lose_or_duplicate_rows(
    lake, reopen, landing, feed, owner, step
):
    write_file(landing, "a.json", json_event("a"))
    bronze.ingest(lake, feed)
    write_file(landing, "b.json", json_event("b"))
    with crashing(owner, step):
        bronze.ingest(lake, feed)
    write_file(landing, "c.json", json_event("c"))
    bronze.ingest(reopen(), feed)
    assert collect_sorted_rows(reopen().bronze.read(), "event_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_concurrent_runs_ingest_each_file_once(
    spark, tmp_path, env, lake, landing, feed
):
    write_file(landing, "a.json", json_event("a"))
    lakes = [Lakehouse(spark, str(tmp_path / "lake"), env=env) for _ in range(3)]
    with ThreadPoolExecutor() as pool:
        assert sorted(
            pool.map(lambda worker_lake: bronze.ingest(worker_lake, feed), lakes)
        ) == [0, 0, 1]
    assert lake.bronze.read().count() == 1


def write_quantity_file(landing, file_format, name, quantity):
    if file_format == "parquet":
        pq.write_table(
            pa.table({"event_id": [name], "quantity": [quantity]}), landing / name
        )
    elif file_format == "csv":
        write_file(landing, name, "event_id,quantity", f"{name},{quantity}")
    else:
        write_file(landing, name, json.dumps({"event_id": name, "quantity": quantity}))


@pytest.mark.parametrize("files_per_scan", [1, 2, 100])
@pytest.mark.parametrize("format", FORMATS)
def test_backlog_is_ingested_as_one_load_with_merged_schema(
    lake, landing, monkeypatch, format, files_per_scan
):
    monkeypatch.setattr(listing, "FILES_PER_SCAN", files_per_scan)
    for name, quantity in {"a": 1, "b": 2, "c": 1.5}.items():
        write_quantity_file(landing, format, name, quantity)
    assert bronze.ingest(lake, Feed(str(landing), format)) == 3
    bronze_df = lake.bronze.read()
    assert collect_sorted_rows(bronze_df, "event_id", "quantity") == [
        ("a", 1),
        ("b", 2),
        ("c", 1.5),
    ]
    assert [field for field in bronze_df.dtypes if "quantity" in field[0]] == [
        ("quantity", "double")
    ]
    assert lake.bronze.progress.latest().number == 1


def test_backlog_with_schema_conflict_leaves_table_unchanged(
    lake, landing, monkeypatch
):
    monkeypatch.setattr(listing, "FILES_PER_SCAN", 1)
    feed = Feed(str(landing), "parquet")
    write_quantity_file(landing, "parquet", "a", 1)
    bronze.ingest(lake, feed)
    files_before = files_of(lake.bronze)
    for name, quantity in {"b": 2, "c": "many", "d": 3}.items():
        write_quantity_file(landing, "parquet", name, quantity)
    with pytest.raises(
        IncompatibleSchemaError, match="quantity arrives as bigint and as string"
    ):
        bronze.ingest(lake, feed)
    assert files_of(lake.bronze) == files_before


def test_clustered_feed_enables_data_skipping_within_date_partition(lake, landing):
    feed = Feed(str(landing), cluster_by=["user_id", "event_id"], rows_per_file=25)
    previous_files = set()
    for load_number, rows_per_day in enumerate(({5: 600, 6: 3}, {5: 300, 6: 300})):
        lines = [
            json_event(
                f"{day}-{n:04}", f"2024-01-0{day}", user_id=n * 7919 % 97 or None
            )
            for day, row_count in rows_per_day.items()
            for n in range(row_count)
        ]
        write_file(landing, f"{load_number}.json", *lines, json_event("untimed", None))
        assert bronze.ingest(lake, feed) == len(lines) + 1
        assert previous_files < (previous_files := files_of(lake.bronze))
    bronze_pdf = (
        lake.bronze.read()
        .selectExpr("*", "_metadata.file_path AS data_file")
        .toPandas()
    )
    partitions = bronze_pdf.groupby(["load_id", "date"])
    assert partitions.data_file.nunique().tolist() == [24, 1, 16, 16]
    assert_data_skipping(
        bronze_pdf[bronze_pdf.date == date(2024, 1, 5)], feed.cluster_by
    )


def test_first_load_without_events_does_not_lock_in_partitioning(lake, landing, feed):
    # The only line in the first file is deliberately malformed.
    for name, line in {"a.json": "no JSON", "b.json": json_event("b")}.items():
        write_file(landing, name, line)
        bronze.ingest(lake, feed)
    assert lake.bronze.partition_by[0] == "date" and lake.bronze.read().count() == 2


def test_null_field_can_evolve_to_struct(lake, landing, feed):
    for name, app in {"a": None, "b": {"os": "web"}}.items():
        write_file(landing, name, json_event(name, app=app))
        bronze.ingest(lake, feed)
    assert collect_sorted_rows(lake.bronze.read(), "app.os") == [(None,), ("web",)]


def test_rejected_load_stays_pending_until_feed_is_tolerant(lake, landing, feed):
    write_file(landing, "a.json", json_event("a", quantity=1))
    bronze.ingest(lake, feed)
    write_file(landing, "b.json", json_event("b", quantity=1.5))
    with pytest.raises(IncompatibleSchemaError, match="quantity"):
        bronze.ingest(lake, feed)
    assert lake.bronze.read().count() == 1
    bronze.ingest(lake, Feed(str(landing), tolerant=True))
    assert collect_sorted_rows(lake.bronze.read(), "quantity", "quantity_as_text") == [
        (None, "1.5"),
        (1, None),
    ]


def test_overwrite_without_event_time_is_unpartitioned_and_rejected_by_silver(
    lake, landing, feed
):
    write_file(landing, "a.json", json_event("a"))
    bronze.ingest(lake, feed)
    write_file(landing, "b.json", '{"event_id": "b"}')
    bronze.ingest(lake, feed, replace=True)
    bronze_df = lake.bronze.read()
    assert collect_sorted_rows(bronze_df, "event_id") == [("b",)]
    assert (
        not {"event_time", "date"} & set(bronze_df.columns)
        and lake.bronze.partition_by == []
    )
    with pytest.raises(MissingColumnError, match="event_time"):
        silver.transform(lake)


@pytest.mark.parametrize("interrupted", [False, True])
def test_compaction_merges_only_loads_processed_by_silver(reopen, lake, interrupted):
    for event_id in "ab":
        append_to_bronze(lake, make_event(event_id), make_event(event_id, None))
        if event_id == "a":
            quarantine.quarantine_invalid_rows(lake)
    append_to_bronze(lake, make_event("alone", "2024-01-01"))
    silver.transform(lake)
    append_to_bronze(lake, make_event("unread"))
    expected_rows = collect_sorted_rows(lake.bronze.read().drop("load_id"))
    untouched_file = min(files_of(lake.bronze))

    if interrupted:
        with crashing(TableWriter, "_store"):
            bronze.fold_loads(lake, min_loads=2)
    else:
        assert bronze.fold_loads(lake, min_loads=2) == 2
    assert collect_sorted_rows(lake.bronze.read().drop("load_id")) == expected_rows
    assert bronze.fold_loads(lake, min_loads=2) == 0
    assert len(files_of(lake.bronze)) == 4 and untouched_file in files_of(lake.bronze)
    assert collect_sorted_rows(reopen().bronze.read().drop("load_id")) == expected_rows
    assert silver.transform(reopen()).read == 1
    assert quarantine.quarantine_invalid_rows(reopen()).read().count() == 2
