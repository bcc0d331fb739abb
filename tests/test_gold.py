"""Tests for refreshing Gold, the staging view and the marts."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from cupel.plans import gold, marts, records, silver
from cupel.queries.workspace import lakehouse_from_silver
from tests.support import (
    parse_utc,
    append_to_bronze,
    make_event,
    files_of,
    get_table_path,
    collect_sorted_rows,
)

FIRST_RUN = parse_utc("2024-03-01")
SECOND_RUN = parse_utc("2024-03-02")


def read_gold_rows(lake):
    """Return the event day, event count and day of last write for each Gold row."""
    return collect_sorted_rows(
        lake.gold.read(),
        "day(event_date)",
        "event_count",
        f"day({gold.AUDIT_TIMESTAMP_COLUMN})",
    )


@pytest.fixture
def corrected(lake):
    """Build Gold for days 1 to 3, then move the only day 1 event to day 2 in Silver."""
    append_to_bronze(
        lake,
        *[make_event(f"e{day}", f"2024-01-0{day}", amount=day) for day in (1, 2, 3)],
    )
    silver.transform(lake)
    gold.aggregate(lake, now=FIRST_RUN)
    append_to_bronze(
        lake, make_event("e1", "2024-01-02", user=2, amount=1, ingested="2024-02-02")
    )
    silver.transform(lake)
    return lake


@pytest.mark.parametrize(
    "job", [gold.aggregate, gold.refresh, marts.build_revenue_mart]
)
def test_job_with_missing_input_warns_and_writes_nothing(lake, caplog, job):
    assert job(lake) == 0 and "does not exist" in caplog.text
    assert not lake.gold.exists() and not lake.revenue.exists()


def test_upsert_retains_stale_rows_until_refresh(corrected):
    gold.aggregate(corrected, now=SECOND_RUN)
    assert read_gold_rows(corrected) == [(1, 1, 1), (2, 2, 2), (3, 1, 2)]
    gold.refresh(corrected, now=SECOND_RUN)
    assert read_gold_rows(corrected) == [(2, 2, 2), (3, 1, 2)]


def test_refresh_recomputes_only_affected_dates(corrected, reopen):
    untouched_file = max(files_of(corrected.gold))
    assert gold.refresh(reopen(), now=SECOND_RUN) == 1
    assert gold.refresh(reopen()) == 0
    assert read_gold_rows(reopen()) == [
        (2, 2, 2),
        (3, 1, 1),
    ] and untouched_file in files_of(corrected.gold)


def test_only_changed_rows_are_rewritten(corrected):
    files_before = files_of(corrected.gold)
    changes_df = gold.upsert_changed(corrected, now=SECOND_RUN)
    expected = [(1, "retained"), (2, "update"), (3, "unchanged")]
    assert collect_sorted_rows(changes_df, "day(event_date)", "change_type") == expected
    assert read_gold_rows(corrected) == [(1, 1, 1), (2, 2, 2), (3, 1, 1)]
    files_after = files_of(corrected.gold)
    gold.upsert_changed(corrected)
    assert (
        len(files_before & files_after) == 2 and files_of(corrected.gold) == files_after
    )


def test_backfill_overwrites_only_requested_date_range(corrected):
    files_before = files_of(corrected.gold)
    gold.backfill(corrected, date(2023, 12, 31), date(2024, 1, 1))
    assert (
        read_gold_rows(corrected) == [(2, 1, 1), (3, 1, 1)]
        and files_of(corrected.gold) < files_before
    )


def test_refresh_after_rebuild_drops_dates_missing_from_silver(corrected):
    silver.rebuild(corrected)
    gold.refresh(corrected, now=SECOND_RUN)
    assert read_gold_rows(corrected) == [(2, 2, 2), (3, 1, 2)]


def test_staging_view_reflects_gold_and_running_totals_respect_start_date(
    spark, corrected
):
    view = marts.create_staging_view(corrected, date(2024, 1, 2))
    marts.build_revenue_mart(corrected, date(2024, 1, 2))
    assert collect_sorted_rows(
        corrected.revenue.read(), "day(event_date)", "revenue_mtd"
    ) == [(2, 2), (3, 5)]
    gold.refresh(corrected)
    assert collect_sorted_rows(spark.sql(f"SELECT sum(event_count) FROM {view}")) == [
        (3,)
    ]


def test_user_sketches_refresh_incrementally_from_silver(corrected):
    sketches = records.refresh_user_sketches(corrected)
    untouched_file = min(files_of(sketches))
    append_to_bronze(corrected, make_event("e3", "2024-01-04", ingested="2024-02-03"))
    silver.transform(corrected)
    records.refresh_user_sketches(corrected)
    estimates = collect_sorted_rows(
        sketches.read(), "day(event_date)", "hll_sketch_estimate(users)"
    )
    assert estimates == [(2, 2), (4, 1)] and untouched_file in files_of(sketches)


def test_rebuilt_mart_stays_sorted_by_date(spark, odd_dir):
    lake = lakehouse_from_silver(spark, odd_dir)
    for _ in range(2):
        mart = marts.build_user_revenue_mart(lake)
    for name in files_of(mart):
        dates = pq.read_table(get_table_path(mart) / name)["event_date"].to_pylist()
        assert dates == sorted(dates)
