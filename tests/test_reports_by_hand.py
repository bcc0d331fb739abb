"""Boundary tests for reports, using small inputs and manually calculated expected results."""

from datetime import date

from cupel.analytics.finance import compute_subscriber_movements
from cupel.analytics.payments import match_refunds
from cupel.analytics.sessions import sessionize
from cupel.analytics.users import compute_cohort_retention
from cupel.audits.deliveries import (
    compute_completeness,
    compute_freshness,
    find_near_duplicate_ids,
)
from cupel.operators.history import compute_revenue_restatements
from tests.support import parse_utc, make_event, events, collect_sorted_rows


def test_session_ends_when_inactivity_exceeds_thirty_minutes(spark):
    steps = [
        ("05 23:30", "view", None),
        ("05 23:30", "add_to_cart", None),
        ("06 00:00", "purchase", 5),
        ("06 00:30:00.000001", "view", None),
        ("06 00:40", "add_to_cart", None),
        ("06 00:41", "purchase", None),
        ("06 09:00", "Purchase", 9),
    ]
    rows = [
        make_event("e", f"2024-01-{time}", kind=event_type, amount=amount)
        for time, event_type, amount in steps
    ]
    assert collect_sorted_rows(
        sessionize(events(spark, *rows, make_event("anonymous", user=None)))
    ) == [
        (1, parse_utc("2024-01-05 23:30"), parse_utc("2024-01-06 00:00"), 3, 1, 5, 1),
        (
            1,
            parse_utc("2024-01-06 00:30:00.000001"),
            parse_utc("2024-01-06 00:41"),
            3,
            1,
            0,
            3,
        ),
        (1, parse_utc("2024-01-06 09:00"), parse_utc("2024-01-06 09:00"), 1, 0, 0, 0),
    ]


def test_flags_over_refund_only_when_cumulative_refunds_exceed_payment(spark):
    parent_events = make_event("paid", "2024-01-09", amount=10), make_event(
        "seen", kind="view"
    )
    refunds = [
        ("a", -10, "paid"),
        ("b", None, "paid"),
        ("c", -1, "paid"),
        ("d", -1, "seen"),
    ]
    rows = [
        make_event(event_id, kind="refund", amount=amount, parent=parent_id)
        for event_id, amount, parent_id in refunds
    ]
    payment = "paid", date(2024, 1, 9), 10
    assert collect_sorted_rows(
        match_refunds(events(spark, *parent_events, *rows[::-1]))
    ) == [
        ("a", -10, "matched", *payment, 10),
        ("b", None, "matched", *payment, 10),
        ("c", -1, "over_refunded", *payment, 11),
        ("d", -1, "unmatched", None, None, None, None),
    ]


def test_classifies_every_subscriber_movement_type(spark):
    amount_by_month = {1: 10, 2: 15, 3: 15, 4: 5, 5: 0, 6: 7}
    rows = [
        make_event("e", f"2024-0{month}-01", kind="subscription", amount=amount)
        for month, amount in amount_by_month.items()
    ]
    columns = "month(month_start)", "movement", "user_count", "revenue_change"
    assert collect_sorted_rows(
        compute_subscriber_movements(events(spark, *rows)), *columns
    ) == [
        (1, "new", 1, 10),
        (2, "expanded", 1, 5),
        (3, "steady", 1, 0),
        (4, "contracted", 1, -10),
        (5, "churned", 1, -5),
        (6, "returned", 1, 7),
        (7, "churned", 1, -7),
    ]


def test_cohort_week_runs_monday_through_sunday(spark):
    rows = [
        make_event("a", "2024-01-07 23:59:59", user=1, amount=10),
        make_event("b", "2024-01-01", user=2, kind="view", amount=99),
        make_event("c", "2024-01-15", user=1, kind="refund", amount=-4),
        make_event("d", "2024-01-21", user=1, kind="view"),
        make_event("e", "2024-01-08", user=3),
        make_event("f", "2024-01-08", user=None, amount=99),
    ]
    assert collect_sorted_rows(compute_cohort_retention(events(spark, *rows))) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0, 10, 10),
        (date(2024, 1, 1), 2, 2, 1, 0.5, -4, 6),
        (date(2024, 1, 8), 0, 1, 1, 1.0, 0, 0),
    ]


def test_initial_revenue_report_includes_events_ingested_by_midnight(spark):
    rows = [
        make_event("moved", "2024-01-05", amount=10, ingested="2024-01-06 00:00"),
        make_event("moved", "2024-01-04", amount=12, ingested="2024-01-07"),
        make_event("late", "2024-01-05", amount=3, ingested="2024-01-06 00:00:01"),
        make_event("late", None, amount=99, ingested="2024-01-08"),
    ]
    assert collect_sorted_rows(compute_revenue_restatements(events(spark, *rows))) == [
        (date(2024, 1, 4), "purchase", 0, 1, 0, 12, 12),
        (date(2024, 1, 5), "purchase", 1, 1, 10, 3, -7),
    ]


def test_freshness_thresholds_are_inclusive(spark):
    event_times = [
        "02 12:00:00.5",
        "02 11:30",
        "02 11:29:59",
        "02 08:00",
        "01 12:00",
        "01 11:59:59",
    ]
    rows = [
        make_event(time, f"2024-02-{time}", ingested="2024-02-02 12:00")
        for time in event_times
    ]
    redelivery = make_event(event_times[1], "2024-01-01", ingested="2024-02-03")
    report = collect_sorted_rows(compute_freshness(events(spark, *rows, redelivery)))
    assert report == [(date(2024, 2, 2), 6, 1, 1, 3, 1, 1801, 86401, 86401)]


def test_completeness_uses_first_delivery_of_each_event(spark):
    deliveries = [("early", 4), ("timely", 5), ("timely", 9), ("next", 6), ("last", 8)]
    rows = [
        make_event(event_id, "2024-01-05 23:00", ingested=f"2024-01-0{day}")
        for event_id, day in deliveries
    ]
    report = collect_sorted_rows(
        compute_completeness(events(spark, *rows)).drop("event_date")
    )
    assert report == [(0, 2, 2, 0.5), (1, 1, 3, 0.75), (3, 1, 4, 1.0)]


def test_near_duplicate_id_revenue_excludes_latest_event(spark):
    rows = [
        make_event("e1", amount=10),
        make_event("E1", kind="view", amount=99),
        make_event(" e1 ", amount=12, ingested="2024-02-02"),
        make_event("é1", amount=1),
        make_event("É1", amount=1),
    ]
    assert collect_sorted_rows(find_near_duplicate_ids(events(spark, *rows))) == [
        ("e1", 3, 10)
    ]
