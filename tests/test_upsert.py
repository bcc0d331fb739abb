"""Tests for upserting rows by key."""

import pytest

from cupel.errors import DuplicateKeyError, IncompatibleSchemaError
from cupel.sinks.upsert import upsert
from tests.support import files_of, frame, overridden, collect_sorted_rows, store

SCHEMA = "day int, kind string, total int"
EXISTING_ROWS = [(1, None, 1), (1, None, 2), (1, "a", 3), (1, "a", 3), (2, "a", 4)]


def upsert_and_collect(table, *rows, keys=("day", "kind"), schema=SCHEMA):
    with table.writer() as writer:
        assert upsert(writer, frame(table.spark, schema, *rows), keys, ["day"]) == len(
            rows
        )
    return collect_sorted_rows(table.read())


@pytest.fixture
def table(spark, lake):
    return store(lake.gold, frame(spark, SCHEMA, *EXISTING_ROWS), "day")


def test_first_upsert_creates_partitioned_table(lake):
    assert upsert_and_collect(lake.gold, (1, "a", 1)) == [(1, "a", 1)]
    assert lake.gold.partition_by == ["day"]


def test_upsert_replaces_all_matching_rows_using_null_safe_equality(table):
    unaffected_files = {name for name in files_of(table) if name.startswith("day=2")}
    for _ in range(2):
        assert upsert_and_collect(table, (1, None, 9), (3, "b", 5)) == [
            (1, None, 9),
            *EXISTING_ROWS[2:],
            (3, "b", 5),
        ]
    assert unaffected_files and unaffected_files < files_of(table)


def test_upsert_can_move_row_to_another_partition(table, reopen):
    assert upsert_and_collect(table, (None, "a", 9), keys=["kind"]) == [
        (None, "a", 9),
        *EXISTING_ROWS[:2],
    ]
    assert upsert_and_collect(table, (3, "a", 9), keys=["kind"]) == [
        *EXISTING_ROWS[:2],
        (3, "a", 9),
    ]
    assert collect_sorted_rows(reopen().gold.read()) == [
        *EXISTING_ROWS[:2],
        (3, "a", 9),
    ]


def test_upsert_drops_emptied_partition_in_dynamic_overwrite_mode(spark, table, reopen):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        rows_after_upsert = upsert_and_collect(table, (3, "a", 9), keys=["kind"])
    assert collect_sorted_rows(reopen().gold.read()) == rows_after_upsert


def test_upsert_supports_unpartitioned_table(spark, lake):
    table = store(lake.gold, frame(spark, SCHEMA, *EXISTING_ROWS))
    assert upsert_and_collect(table, (1, "a", 9)) == [
        *EXISTING_ROWS[:2],
        (1, "a", 9),
        (2, "a", 4),
    ]


def test_empty_source_does_not_rewrite_files(table):
    files_before = files_of(table)
    assert (
        upsert_and_collect(table) == EXISTING_ROWS and files_of(table) == files_before
    )


def test_invalid_source_leaves_table_unchanged(table):
    files_before = files_of(table)
    with pytest.raises(DuplicateKeyError):
        upsert_and_collect(table, (1, None, 1), (1, None, 2))
    with pytest.raises(IncompatibleSchemaError):
        upsert_and_collect(
            table, (1, "a", "many"), schema="day int, kind string, total string"
        )
    assert (
        files_of(table) == files_before
        and collect_sorted_rows(table.read()) == EXISTING_ROWS
    )
