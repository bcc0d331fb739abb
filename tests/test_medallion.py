"""End-to-end tests for the medallion pipeline."""

import pytest

from cupel import Feed
from cupel.plans import bronze, medallion
from tests.support import files_of, json_event, collect_sorted_rows, store, write_file


def revenue(lake):
    return collect_sorted_rows(
        lake.revenue.read(), "day(event_date)", "transaction_count", "total_revenue"
    )


@pytest.mark.parametrize("stop", ["bronze", "silver", "gold"])
def test_late_events_and_corrections_propagate_to_mart_after_partial_run(
    reopen, landing, stop
):
    feed = Feed(str(landing))
    write_file(
        landing, "1.json", json_event("a", amount=100), json_event("b", "2024-01-06")
    )
    medallion.run(reopen(), feed)
    late_event = json_event("c", amount=200, coupon="new field")
    corrected_event = json_event("b", "2024-01-07")
    write_file(landing, "2.json", late_event, corrected_event)
    medallion.run(reopen(), feed, stop_after=stop)
    medallion.run(reopen(), feed)
    lake = reopen()
    assert revenue(lake) == [(5, 2, 300), (7, 1, 1)]
    assert collect_sorted_rows(lake.silver.read(), "coupon") == [
        (None,),
        (None,),
        ("new field",),
    ]


def test_extreme_dates_are_stored_and_can_be_corrected(lake, reopen, landing):
    timestamps = [
        "0001-01-01T00:00:00+01:00",
        "1582-10-10",
        "9999-12-31T23:00:00-05:00",
    ]
    write_file(landing, "1.json", *[json_event(ts, ts) for ts in timestamps])
    medallion.run(lake, Feed(str(landing)))
    event_dates = collect_sorted_rows(reopen().gold.read(), "string(event_date)")
    assert event_dates == [("+10000-01-01",), ("0000-12-31",), ("1582-10-10",)]
    write_file(landing, "2.json", *map(json_event, timestamps))
    medallion.run(reopen(), Feed(str(landing)))
    assert collect_sorted_rows(
        reopen().gold.read(), "day(event_date)", "event_count"
    ) == [(5, 3)]


def test_load_without_valid_events_creates_empty_tables(lake, landing):
    write_file(landing, "1.json", json_event(None))
    medallion.run(lake, Feed(str(landing)))
    assert revenue(lake) == []
    write_file(landing, "2.json", json_event("a"))
    medallion.run(lake, Feed(str(landing)))
    assert revenue(lake) == [(5, 1, 1)]


def test_rebuild_overwrites_downstream_layers_and_preserves_bronze_and_checkpoint(
    spark, lake, landing
):
    write_file(landing, "1.json", json_event("a"))
    bronze.ingest(lake, Feed(str(landing)))
    for table in (lake.silver, lake.gold, lake.revenue):
        store(table, spark.range(3))
    files_before = files_of(lake.bronze)
    medallion.rebuild(lake)
    assert revenue(lake) == [(5, 1, 1)]
    assert (
        bronze.ingest(lake, Feed(str(landing))) == 0
        and files_of(lake.bronze) == files_before
    )
