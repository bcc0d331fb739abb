"""Tests for user data erasure across all layers."""

from unittest.mock import patch

import pytest

from cupel.plans import erasure, gold, medallion, quarantine
from cupel.plans.erasure import erase_users
from cupel.plans.event_index import EventIndex
from cupel.sinks import writer
from cupel.sinks.table import Table
from tests.support import (
    crashing,
    append_to_bronze,
    make_event,
    files_of,
    frame,
    overridden,
    get_physical_plan,
    collect_sorted_rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize(
    "failure",
    [None, (EventIndex, "catch_up"), (Table, "declared_rows"), (gold, "refresh")],
)
def test_erasure_removes_users_and_all_event_versions_from_files(
    spark, lake, reopen, failure
):
    append_to_bronze(
        lake,
        make_event("theirs", "2024-01-01", user=7, amount=5),
        make_event("moved", user=7),
    )
    append_to_bronze(
        lake,
        make_event("moved", user=8, ingested="2024-02-02"),
        make_event("beside", amount=2),
    )
    append_to_bronze(
        lake,
        make_event(None, None, user=7),
        make_event(None, user=None),
        make_event("far", "2024-01-09"),
    )
    medallion.rebuild(lake)
    quarantine.quarantine_invalid_rows(lake)

    def list_files(substring=""):
        layers = lake.bronze, lake.silver, lake.gold
        return {
            name for table in layers for name in files_of(table) if substring in name
        }

    untouched_files = list_files("2024-01-09")
    requests_df = frame(spark, "user_id bigint", (7,), (7,), (None,))
    if failure:
        with crashing(*failure):
            erase_users(lake, requests_df)
    erase_users(lake := reopen(), requests_df)

    def read_ids_from_files(table):
        return [
            event_id
            for (event_id,) in collect_sorted_rows(
                spark.read.parquet(table.location), "event_id"
            )
        ]

    assert read_ids_from_files(lake.bronze) == [None, "beside", "far"]
    assert read_ids_from_files(lake.silver) == ["beside", "far"]
    assert read_ids_from_files(lake.beside_events("silver", "index")) == [
        "beside",
        "far",
    ]
    assert read_ids_from_files(lake.beside_events("silver", "quarantine")) == [None]
    assert collect_sorted_rows(lake.gold.read(), "day(event_date)", "event_count") == [
        (5, 1),
        (9, 1),
    ]
    assert collect_sorted_rows(
        lake.revenue.read(), "day(event_date)", "revenue_mtd"
    ) == [(5, 2), (9, 2)]
    assert list_files("2024-01-09") == untouched_files
    if not failure:
        files_before = list_files()
        erase_users(lake, requests_df)
        assert list_files() == files_before


def run_erasure_and_detect_shuffles(spark, lake):
    """Erase a user with reassigned events and return whether each Silver/Bronze write shuffled."""
    append_to_bronze(
        lake,
        *[
            make_event(event_id, user=7)
            for event_id in ("theirs", "moved", "orphaned", None)
        ],
    )
    later_ingestion = {"ingested": "2024-02-02"}
    append_to_bronze(
        lake,
        make_event("moved", "2024-01-06", user=8, **later_ingestion),
        make_event("orphaned", None, user=None, **later_ingestion),
        *[
            make_event(f"e{n}", f"2024-01-0{5 + n % 2}", user=10 + n, **later_ingestion)
            for n in range(8)
        ],
    )
    medallion.rebuild(lake)
    write_patch = patch.object(writer, "write_files", wraps=writer.write_files)
    with overridden(spark, NO_BROADCAST_CONF), write_patch as write_spy:
        erase_users(lake, frame(spark, "user_id bigint", (7,)))
        plans = [
            (f"{call.args[1]}/", get_physical_plan(call.args[0]))
            for call in write_spy.mock_calls
        ]
    layers = lake.silver, lake.bronze
    for table in layers:
        assert collect_sorted_rows(table.read(), "event_id") == [
            (f"e{n}",) for n in range(8)
        ]
        assert len(files_of(table)) == 2
    path_prefixes = tuple(
        f"{path}/" for table in layers for path in (table.location, table.state_path)
    )
    return [
        ") Exchange" in plan for path, plan in plans if path.startswith(path_prefixes)
    ]


def test_retained_rows_are_not_shuffled(spark, lake):
    assert run_erasure_and_detect_shuffles(spark, lake) == [False] * 4


def test_erasure_above_broadcast_threshold_deletes_same_rows(spark, lake):
    with patch.object(erasure, "_BROADCAST_BYTES", 0):
        assert run_erasure_and_detect_shuffles(spark, lake) == [True] * 4
