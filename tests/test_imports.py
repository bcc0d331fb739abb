"""Tests for importing tables from a legacy system."""

from cupel.plans import gold, silver
from cupel.plans.imports import import_gold, import_silver
from tests.support import append_to_bronze, make_event, events, collect_sorted_rows


def test_next_run_after_import_reprocesses_upstream_layer(spark, lake):
    append_to_bronze(lake, make_event("a"), make_event("b"))
    silver.transform(lake)
    gold.refresh(lake)

    import_gold(lake, lake.gold.read().replace(2, 99, "event_count"))
    assert gold.refresh(lake) == 1 and collect_sorted_rows(
        lake.gold.read(), "event_count"
    ) == [(2,)]

    import_silver(lake, events(spark, make_event("imported")))
    silver.transform(lake)
    assert collect_sorted_rows(lake.silver.read(), "event_id") == [
        ("a",),
        ("b",),
        ("imported",),
    ]
