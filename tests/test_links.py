"""Brute-force comparison tests for payment chains and identity resolution."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

from cupel.analytics.payments import find_chain_roots
from cupel.analytics.users import resolve_identities
from cupel.operators.skew import HOT_KEY_THRESHOLD_SETTING
from cupel.queries.users import user_identity_groups
from cupel.sources.tables import read_export
from tests.support import make_event, events, overridden, collect_sorted_rows


def compute_connected_components(silver_df):
    devices_by_user = defaultdict(set)
    users_by_device = defaultdict(set)
    for user, device in collect_sorted_rows(
        silver_df.filter("user_id IS NOT NULL"), "user_id", "device_id"
    ):
        devices_by_user[user] |= {device} - {None, ""}
        users_by_device[device].add(user)
    group_by_user = {}
    for root_user in sorted(devices_by_user):
        stack = [root_user]
        while stack:
            if (user := stack.pop()) not in group_by_user:
                group_by_user[user] = root_user
                stack += [
                    neighbor
                    for device in devices_by_user[user]
                    for neighbor in users_by_device[device]
                ]
    group_sizes = Counter(group_by_user.values())
    return sorted(
        (u, group, group_sizes[group], len(devices_by_user[u]))
        for u, group in group_by_user.items()
    )


def test_identity_groups_match_brute_force(spark, data_dir):
    expected = compute_connected_components(
        read_export(spark, data_dir, "silver_events")
    )
    assert collect_sorted_rows(user_identity_groups(spark, data_dir)) == expected


def test_identity_resolution_handles_long_path_and_hot_device(spark):
    users = Random(0).sample(range(60), 60)
    path_edges = [(user, f"home {pair}") for pair in pairwise(users) for user in pair]
    edges = [
        *path_edges,
        *[(user, "kiosk") for user in range(100, 130)],
        (None, "kiosk"),
        (200, ""),
    ]
    silver_df = events(
        spark, *[make_event("e", user=user, device=device) for user, device in edges]
    )
    with overridden(spark, {HOT_KEY_THRESHOLD_SETTING: 10}):
        assert collect_sorted_rows(
            resolve_identities(silver_df)
        ) == compute_connected_components(silver_df)


def test_find_chain_roots_handles_long_broken_and_cyclic_chains(spark):
    parents = {str(n): str(n - 1) if n else None for n in range(131)}
    parents |= {
        "orphan": "gone",
        "heir": "orphan",
        "self": "self",
        "a": "b",
        "b": "a",
        "tail": "a",
    }
    roots_df = find_chain_roots(
        events(
            spark,
            *[
                make_event(event_id, parent=parent_id)
                for event_id, parent_id in parents.items()
            ],
        )
    )
    expected = [(str(n), "complete", "0", n) for n in range(1, 131)]
    expected += [("orphan", "broken", "orphan", 0), ("heir", "broken", "orphan", 1)]
    expected += [
        (event_id, "cycle", None, None) for event_id in ("self", "a", "b", "tail")
    ]
    assert collect_sorted_rows(roots_df.drop("root_date")) == sorted(expected)


def test_unlinked_event_yields_no_chains_and_singleton_group(spark):
    silver_df = events(spark, make_event("a"))
    assert find_chain_roots(silver_df).isEmpty() and collect_sorted_rows(
        resolve_identities(silver_df)
    ) == [(1, 1, 1, 0)]
