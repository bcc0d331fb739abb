"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from cupel.analytics.sketches import QUANTILES, find_hot_keys
from cupel.operators.revenue import is_revenue
from cupel.queries import estimates, users
from cupel.sources.tables import read_export
from tests.support import overridden, collect_sorted_rows


def test_approx_distinct_user_counts_are_within_five_percent(spark, data_dir):
    key_columns = "grain", "period_start", "event_type", "event_count"
    by_type_df = users.event_summary_rollup(spark, data_dir).filter("NOT all_types")
    exact_rows = collect_sorted_rows(by_type_df, *key_columns, "unique_users")
    estimated_rows = collect_sorted_rows(
        estimates.approx_unique_users_rollup(spark, data_dir)
    )
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    silver_df = read_export(spark, data_dir, "silver_events")
    revenue_df = silver_df.filter(is_revenue()).dropna(subset="amount")
    amounts_by_group = defaultdict(list)
    for month, event_type, amount in collect_sorted_rows(
        revenue_df, "trunc(event_time, 'month')", "event_type", "amount"
    ):
        amounts_by_group[month, event_type].append(amount)
    for (
        month,
        event_type,
        count,
        min_amount,
        *quantile_amounts,
        max_amount,
    ) in collect_sorted_rows(estimates.approx_amount_quantiles(spark, data_dir)):
        amounts = amounts_by_group.pop((month, event_type))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for amount, quantile in zip(quantile_amounts, QUANTILES.values(), strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not amounts_by_group


def test_finds_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    bronze_df = read_export(spark, data_dir, "bronze_events")
    columns = "event_id user_id device_id"
    rows = collect_sorted_rows(bronze_df, *columns.split())
    cells = (cell for row in rows for cell in zip(columns.split(), row, strict=True))
    exact_counts = Counter(
        (name, str(value)) for name, value in cells if value is not None
    )
    estimated_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.004 * len(rows) and abs(
            estimate - exact_counts[key]
        ) <= 0.001 * len(rows)


def test_hot_key_detection_handles_empty_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert collect_sorted_rows(find_hot_keys(spark.range(1), ["id"])) == [
            ("id", "0", 1)
        ]
        assert collect_sorted_rows(find_hot_keys(spark.range(0), ["id"])) == []
