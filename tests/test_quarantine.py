"""Tests for quarantine tables and per-run quality metrics. The invalid input is synthetic."""

from cupel import Feed
from cupel.plans import medallion, quarantine, records, silver
from cupel.sinks.progress import ProgressLog
from tests.support import (
    crashing,
    append_to_bronze,
    make_event,
    files_of,
    frame,
    json_event,
    collect_sorted_rows,
    write_file,
)


def test_each_bronze_row_is_accepted_or_quarantined_exactly_once(lake):
    for row in (make_event("a", amount=1), make_event("b")):
        append_to_bronze(lake, row, row)
        for _ in range(2):
            split = quarantine.split_invalid_rows(lake, required=["event_id", "amount"])
    assert collect_sorted_rows(split.accepted.read(), "event_id") == [("a",)] * 2
    assert (
        collect_sorted_rows(split.quarantine.read(), "event_id", "missing_fields")
        == [("b", "amount")] * 2
    )


def test_quality_metrics_are_recorded_once_per_run(lake):
    for day, event_id in ((1, "a"), (2, None)):
        append_to_bronze(lake, make_event(event_id, ingested=f"2024-02-0{day}"))
        for _ in range(2):
            metrics_table = records.append_quality_metrics(lake)
    assert collect_sorted_rows(
        metrics_table.read(), "day(_ingested_at)", "pct_valid"
    ) == [(1, 100), (2, 0)]


def test_failed_quality_metrics_write_is_recovered_on_next_run(lake, reopen):
    append_to_bronze(lake, make_event("a", ingested="2024-02-01"))
    records.append_quality_metrics(lake)
    append_to_bronze(lake, make_event("a", ingested="2024-02-02"))
    with crashing(ProgressLog, "record"):
        records.append_quality_metrics(lake)
    append_to_bronze(lake, make_event("a", ingested="2024-02-03"))
    metrics_table = records.append_quality_metrics(reopen())
    assert collect_sorted_rows(metrics_table.read(), "day(_ingested_at)") == [
        (1,),
        (2,),
        (3,),
    ]


def test_parses_valid_lines_and_quarantines_malformed_lines_verbatim(spark, lake):
    raw_lines = [
        json_event("a", None, extra=1),
        "{cut",
        json_event("b", "", amount="x"),
        " ",
    ]
    rows = [("a.json", line_no, line) for line_no, line in enumerate(raw_lines)]
    lines_df = frame(spark, "source_file string, line_no int, raw_line string", *rows)
    split = quarantine.split_raw_lines(lake, lines_df)
    assert collect_sorted_rows(split.accepted.read(), "event_id", "extra") == [("a", 1)]
    assert collect_sorted_rows(split.quarantine.read(), "reason", "raw_line") == [
        ("bad_event_time", raw_lines[2]),
        ("not_an_object", raw_lines[1]),
    ]


def test_replay_inserts_only_new_events_and_is_idempotent(lake, landing):
    event_times = [
        ("known", "2024-01-17"),
        ("known", 1705000000),
        ("new", "17/01/2024 09:15"),
    ]
    write_file(
        landing,
        "a.json",
        *[json_event(*pair) for pair in [*event_times, ("lost", "soon")]],
    )
    medallion.run(lake, Feed(str(landing)), stop_after="silver")
    tables = lake.silver, quarantine.quarantine_invalid_rows(lake)
    initial_silver_files = files_of(lake.silver)

    assert collect_sorted_rows(
        quarantine.replay_quarantined_events(lake), "event_id", "time_form"
    ) == [("new", "day_first")]
    assert collect_sorted_rows(lake.silver.read(), "event_id", "day(date)") == [
        ("known", 17),
        ("new", 17),
    ]
    assert initial_silver_files < files_of(lake.silver)
    quarantined_df = quarantine.quarantine_invalid_rows(lake).read()
    assert collect_sorted_rows(quarantined_df, "event_id") == [("known",), ("lost",)]
    files_before = list(map(files_of, tables))
    assert (
        quarantine.replay_quarantined_events(lake).isEmpty()
        and list(map(files_of, tables)) == files_before
    )

    silver.rebuild(lake)
    quarantine.quarantine_invalid_rows(lake, from_start=True)
    assert collect_sorted_rows(
        quarantine.replay_quarantined_events(lake), "event_id"
    ) == [("new",)]
