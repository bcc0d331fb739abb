"""Tests for the CLI and its configuration files."""

from datetime import date
from pathlib import Path

import pytest

from cupel import Config
from cupel.cli import main
from cupel.events import DELIVERY_COLUMNS
from cupel.plans.reports import REPORTS
from cupel.queries.merges import MERGED_EVENTS_SQL
from tests.support import (
    assert_matches_sql,
    json_event,
    collect_sorted_rows,
    write_file,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def cupel(spark, tmp_path, env):
    """Return a function that runs a command on the test lakehouse and asserts its exit status."""

    def run(command, status=0):
        assert (
            main([*command.split(), "--root", str(tmp_path / "lake"), "--env", env])
            == status
        )

    return run


def test_stages_process_two_feeds_as_separate_jobs(cupel, lake, landing):
    write_file(
        landing,
        "api/a.json",
        json_event("a", quantity=1),
        json_event("b", "2024-01-02"),
    )
    write_file(
        landing, "csv/a.csv", "event_id,event_time,event_type,account_code,quantity"
    )
    write_file(
        landing, "csv/b.csv", "account_code,event_id,event_time", "007,c,2024-01-05"
    )
    cupel(f"bronze --landing {landing}/api --config {EXAMPLES_DIR}/api_events.yaml")
    cupel(f"bronze --landing {landing}/csv --config {EXAMPLES_DIR}/csv_drops.yaml")
    for command in ("silver", "gold --mode changed", "mart --start-date 2024-01-03"):
        cupel(command)
    assert collect_sorted_rows(lake.silver.read(), "account_code") == [
        (None,),
        (None,),
        ("007",),
    ]
    assert collect_sorted_rows(lake.revenue.read(), "event_date", "total_revenue") == [
        (date(2024, 1, 5), 1)
    ]


def test_all_batch_jobs_run_on_pipeline_output(cupel, lake, landing):
    write_file(landing, "a.json", json_event("a", parent_event_id="b", device_id="d"))
    commands = f"""
        run --landing {landing}
        report {" ".join(REPORTS)}
        inspect drift --landing {landing}
        quarantine-lines --landing {landing}
        compact --landing {landing}
        quarantine
        quality
        versions
        user-mart
        stage-counts
        cluster user_id event_time --files 2
        silver-as-of 2999-01-01
        gold-as-of 2000-01-01 2999-01-01
        changes 2000-01-01 2999-01-01
        forecast 2024-01-01 2024-02-01
        propensity 2024-02-01
        backfill 2024-01-05 2024-01-06
        rollback 2000-01-01 2999-01-01
        rebuild
    """
    for command in commands.strip().splitlines():
        cupel(command)
    changes_df = lake.beside_events("reports", "changes").read()
    assert collect_sorted_rows(changes_df, "event_id", "change_type") == [
        ("a", "insert")
    ]
    assert lake.revenue.read().isEmpty()


def test_jobs_read_parquet_directory(spark, cupel, lake, landing, odd_dir):
    spark.read.parquet(f"{odd_dir}/raw_events.parquet").write.parquet(
        f"{landing}/messages"
    )
    cupel(f"stream mart {landing}")
    streamed_count = lake.silver.read().count()
    for command in ("quarantine", "replay", f"migrate {odd_dir}/legacy_events.parquet"):
        cupel(command)
    assert (
        not lake.revenue.read().isEmpty()
        and lake.silver.read().count() > streamed_count
    )


def test_jobs_resume_from_imported_tables(cupel, lake, odd_dir):
    for layer in ("bronze", "bronze", "silver"):
        cupel(f"import {layer} {odd_dir}/{layer}_events.parquet")
    cupel("silver")
    merged_df = lake.silver.read().select(*DELIVERY_COLUMNS, "date")
    assert_matches_sql(merged_df, MERGED_EVENTS_SQL, odd_dir)


@pytest.mark.parametrize(
    "command", ["silver", "gold", "gold --mode changed", "mart", "rebuild"]
)
def test_stage_without_input_succeeds(cupel, command):
    cupel(command)


@pytest.mark.parametrize(
    "text", ["tabels: {}", "silver: {required: []}", "feed: {format: xml}"]
)
def test_invalid_config_fails_job(cupel, landing, tmp_path, caplog, text):
    config_path = write_file(tmp_path, "feed.yaml", text)
    cupel(f"bronze --landing {landing} --config {config_path}", status=1)
    assert "bronze failed" in caplog.text


def test_config_sets_column_mappings_and_table_names(spark):
    config = Config.load(spark, str(EXAMPLES_DIR / "app_events.yaml"))
    assert (
        config.tables.events == "app_events"
        and "_source_file" not in config.silver.order_by
    )
    assert config.feed_at("somewhere").columns == {
        "ts": "event_time",
        "value": "amount",
    }
