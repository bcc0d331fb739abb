"""Tests for point-in-time snapshots of the daily summary."""

import re
from functools import reduce
from random import Random

from pyspark.sql import DataFrame

from cupel.functions.periods import instant
from cupel.operators.history import events_as_of, summaries_as_of
from cupel.operators.summary import daily_summary
from tests.support import (
    parse_utc,
    make_event,
    events,
    get_physical_plan,
    collect_sorted_rows,
)

CUTOFFS = [parse_utc(f"2024-02-0{day}") for day in range(2, 8)]


def test_user_level_rows_are_not_exploded_per_cutoff(spark):
    plan = get_physical_plan(summaries_as_of(events(spark, make_event("a")), CUTOFFS))
    [generate_node] = re.findall(r"\) Generate.*\nInput.*", plan)
    assert "user_id" not in generate_node


def test_snapshots_match_full_rebuilds_when_users_leave_and_rejoin_groups(spark):
    choice = Random(0).choice

    def make_random_event():
        return make_event(
            choice([None, *(f"e{n}" for n in range(40))]),
            choice([None, "2024-01-05 10:00", "2024-01-05 11:00", "2024-01-06 10:00"]),
            user=choice([None, 1, 2, 3, 4, 5]),
            kind=choice([None, "purchase"]),
            amount=choice([None, 1, 2.5]),
            ingested=f"2024-02-0{choice(range(1, 9))}",
        )

    events_df = events(
        spark,
        *[make_random_event() for _ in range(200)],
        make_event("alone", user=None, kind="view"),
    )
    rebuilt_dfs = [
        daily_summary(events_as_of(events_df, cutoff)).select(
            instant(cutoff).alias("as_of"), "*"
        )
        for cutoff in CUTOFFS
    ]
    assert collect_sorted_rows(
        summaries_as_of(events_df, CUTOFFS)
    ) == collect_sorted_rows(reduce(DataFrame.union, rebuilt_dfs))
