"""Tests for table replacement, appends and write locking."""

import os
import time
from pathlib import Path
from queue import Queue
from unittest.mock import patch

import pytest

from cupel import Lakehouse
from cupel.errors import (
    IncompatibleSchemaError,
    LeaseExpiredError,
    ReadOnlyTableError,
    TableBusyError,
)
from cupel.folders import Folder
from cupel.scratch import job_scratch, materialize, get_scratch_root
from cupel.sinks import catalog, lock
from cupel.sinks.lock import Lease, exclusive
from cupel.sinks.table import Table
from tests.support import (
    InjectedFailure,
    crashing,
    files_of,
    get_table_path,
    frame,
    collect_sorted_rows,
    store,
)


def append(table, query, load_id):
    with table.writer() as writer:
        return writer.append(table.spark.sql(query), load_id)


def test_replace_drops_old_partitions_and_columns(spark, lake):
    table = store(lake.bronze, frame(spark, "day int, old int", (1, 1), (2, 2)), "day")
    store(table, frame(spark, "day int, new string", (2, "x"), (None, "y")), "day")
    assert table.read().columns == ["day", "new"]
    assert collect_sorted_rows(table.read()) == [(None, "y"), (2, "x")]
    assert len(files_of(table)) == 2 and not list(
        get_table_path(table).parent.rglob("staged-*")
    )


def test_failed_replace_leaves_table_unchanged(spark, lake):
    table = store(lake.bronze, spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        store(
            table,
            spark.range(5).filter("assert_true(id < 4, 'made-up failure') IS NULL"),
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_append_evolves_schema_without_rewriting_files(lake, reopen):
    append(
        lake.bronze,
        "SELECT 1 AS id, 'mail' AS channel, struct('web' AS os) AS app",
        "first",
    )
    files_before = files_of(lake.bronze)
    append(
        lake.bronze,
        "SELECT 'EUR' AS currency, struct('ja' AS locale) AS app, 2 AS id",
        "next",
    )
    assert files_before < files_of(lake.bronze)
    assert collect_sorted_rows(
        reopen().bronze.read(), "id", "channel", "currency", "app.*"
    ) == [
        (1, "mail", None, "web", None),
        (2, None, "EUR", None, "ja"),
    ]


def test_append_rejects_incompatible_type_and_leaves_table_unchanged(lake):
    append(lake.bronze, "SELECT struct(1L AS quantity) AS item", "first")
    files_before = files_of(lake.bronze)
    with pytest.raises(
        IncompatibleSchemaError, match="item.quantity is stored as bigint"
    ):
        append(
            lake.bronze, "SELECT struct(1.5D AS quantity) AS item, 1 AS extra", "next"
        )
    assert (
        files_of(lake.bronze) == files_before
        and "extra" not in lake.bronze.read().columns
    )


def test_append_is_idempotent_per_load_id(lake):
    for _ in range(2):
        append(lake.bronze, "SELECT 1 AS id", "first")
    assert lake.bronze.read().count() == 1


def test_catalog_recovers_after_failed_partition_registration(spark, lake):
    table = lake.bronze
    append(table, "SELECT 1 AS id", "first")
    with crashing(catalog, "add_partitions"):
        append(table, "SELECT 2 AS id", "next")
    assert collect_sorted_rows(
        Table(spark, table.database, table.home, "events").read(), "id"
    ) == [(1,), (2,)]


def test_rows_stay_readable_while_table_is_reregistered(spark, lake):
    append(lake.bronze, "SELECT 1 AS id, struct(1 AS old_field) AS app", "first")
    with crashing(spark.catalog, "recoverPartitions"):
        append(lake.bronze, "SELECT 2 AS id, struct('x' AS new_field) AS app", "next")
    assert collect_sorted_rows(spark.table(lake.bronze.name), "id") == [(1,)]
    assert collect_sorted_rows(lake.bronze.read(), "id") == [(1,), (2,)]


def test_catalog_entry_is_reused_when_replacing_data_or_adding_columns(spark, lake):
    table = store(lake.gold, frame(spark, "day int, n int", (1, 1), (None, 2)), "day")
    append(lake.bronze, "SELECT 1 AS id", "first")
    with patch.object(catalog, "declare_table", side_effect=AssertionError):
        store(table, frame(spark, "day int, n int", (3, 3)), "day")
        append(lake.bronze, "SELECT 2 AS id, 'x' AS new_field", "next")
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {table.name}")) == [
        ("day=3",)
    ]
    assert collect_sorted_rows(table.read()) == [(3, 3)]
    assert collect_sorted_rows(lake.bronze.read(), "id", "new_field") == [
        (1, None),
        (2, "x"),
    ]


def test_replace_preserves_table_properties_regardless_of_schema(spark, lake):
    mart = store(lake.revenue, spark.range(1))
    spark.sql(f"ALTER TABLE {mart.name} SET TBLPROPERTIES ('team' = 'finance')")
    for df in (spark.range(2), spark.range(3).toDF("renamed")):
        assert collect_sorted_rows(store(mart, df).read()) == collect_sorted_rows(df)
        assert ("team", "finance") in collect_sorted_rows(
            spark.sql(f"SHOW TBLPROPERTIES {mart.name}")
        )


def test_write_does_not_modify_session_config(spark, lake):
    with patch.object(spark.conf, "set", side_effect=AssertionError):
        for _ in range(2):
            store(lake.gold, spark.range(2))


def test_up_to_date_catalog_entry_is_not_recreated(spark, lake):
    table = store(lake.bronze, spark.range(2))
    with patch.object(catalog, "declare_table", side_effect=AssertionError):
        assert Table(spark, table.database, table.home, "events").read().count() == 2


def test_linked_table_is_read_only(spark, lake, tmp_path):
    spark.range(3).selectExpr("id", "id AS day").write.parquet(
        f"{tmp_path}/t", partitionBy="day"
    )
    lake.bronze.link(f"{tmp_path}/t")
    with pytest.raises(ReadOnlyTableError):
        store(lake.bronze, spark.range(1))
    assert lake.bronze.read().count() == 3


def test_external_files_at_table_location_are_not_overwritten(spark, lake):
    spark.range(3).write.parquet(lake.bronze.location)
    files_before = files_of(lake.bronze)
    with pytest.raises(ReadOnlyTableError):
        store(lake.bronze, spark.range(1))
    assert files_of(lake.bronze) == files_before


def test_supports_relative_root_path_with_special_characters(spark, tmp_path, env):
    lake = Lakehouse(spark, os.path.relpath(tmp_path / "l'été 100%"), env=env)
    assert (
        store(lake.gold, spark.range(2).selectExpr("id", "1 AS day"), "day")
        .read()
        .count()
        == 2
    )


def test_second_writer_times_out_while_lock_is_held(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with exclusive(folder), pytest.raises(TableBusyError), exclusive(
        folder, patience=0
    ):
        pytest.fail("both runs were let in")
    assert not list(tmp_path.iterdir())


def test_expired_lease_does_not_block_lock_acquisition(spark, tmp_path):
    (tmp_path / "claim-dead").touch()
    os.utime(tmp_path / "claim-dead", (0, 0))
    with exclusive(Folder(spark, str(tmp_path)), patience=0):
        assert len(list(tmp_path.glob("claim-*"))) == 2


def test_lease_renewal_continues_after_failed_attempt(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    attempts = Queue()

    def failing_touch(name):
        attempts.put(name)
        raise InjectedFailure

    with exclusive(folder, expiry=0.1), patch.object(folder, "touch", failing_touch):
        assert attempts.get(timeout=10) == attempts.get(timeout=10)


@pytest.mark.parametrize("staged", [False, True])
def test_writer_with_expired_lease_leaves_table_unchanged(spark, lake, staged):
    table = lake.bronze
    append(table, "SELECT 1L AS id", "first")
    state_before = files_of(table), table.progress.latest()
    with table.writer() as writer, patch.object(lock, "time") as mock_time:
        mock_time.time.return_value = time.time() + 301
        with pytest.raises(LeaseExpiredError):
            (
                writer.replace(spark.range(5))
                if staged
                else writer.append(spark.range(5), "next")
            )
    assert collect_sorted_rows(table.read(), "id") == [(1,)]
    assert (files_of(table), table.progress.latest()) == state_before


def test_expired_lease_cannot_be_renewed(spark, tmp_path):
    lease = Lease(Folder(spark, str(tmp_path)), "claim", expiry=0.01)
    time.sleep(0.02)
    lease.renew()
    with pytest.raises(LeaseExpiredError):
        lease.require_held()


def test_job_removes_only_its_own_scratch_data(spark):
    existing_df = materialize(spark.range(2))
    paths_before = set(Path(get_scratch_root(spark)).iterdir())
    with job_scratch(spark):
        assert materialize(spark.range(3)).count() == 3
    assert (
        set(Path(get_scratch_root(spark)).iterdir()) == paths_before
        and existing_df.count() == 2
    )
