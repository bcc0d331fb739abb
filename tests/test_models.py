"""Tests for ML model accuracy on held-out events and handling of edge-case input."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.analytics.anomalies import detect_metric_anomalies
from cupel.analytics.forecast import forecast_revenue
from cupel.analytics.propensity import predict_purchase_propensity
from cupel.analytics.segments import segment_payers
from cupel.queries import estimates
from cupel.sources.tables import read_export
from tests.support import parse_utc, make_event, events, collect_sorted_rows


def test_forecast_beats_mean_baseline_for_high_volume_event_types(spark, data_root):
    forecast_df = estimates.revenue_forecast(spark, f"{data_root}/sf0.1")
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col("actual_revenue")))
        for name in forecast_df.columns[3:]
    ]
    mae_by_type = {
        event_type: errors
        for event_type, *errors in collect_sorted_rows(
            forecast_df.groupBy("event_type").agg(*mae_exprs)
        )
    }
    assert forecast_df.count() == 42
    for baseline_error, forecast_error in (
        mae_by_type["purchase"],
        mae_by_type["subscription"],
    ):
        assert forecast_error < baseline_error


def test_forecast_ignores_future_events_and_is_zero_without_history(spark):
    past_events = [
        make_event(f"p{day}", f"2024-01-{day:02}", amount=10) for day in range(1, 29)
    ]
    future_events = [
        make_event(event_type, "2024-01-29", kind=event_type, amount=999)
        for event_type in ("purchase", "refund")
    ]
    silver_df = events(spark, *past_events, *future_events)
    forecast_df = forecast_revenue(
        silver_df, date(2024, 1, 1), date(2024, 1, 29), horizon=1
    )
    assert collect_sorted_rows(
        forecast_df, "event_type", "actual_revenue", "forecast_revenue"
    ) == [
        ("purchase", 999, pytest.approx(10)),
        ("refund", 999, 0),
        ("subscription", 0, 0),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_propensity_model_meets_minimum_auc(spark, data_root, scale):
    scores = estimates.repeat_purchase_model(spark, f"{data_root}/{scale}").toPandas()
    num_positive = scores.purchased.sum()
    num_negative = (~scores.purchased).sum()
    rank_sum = scores.probability.rank()[scores.purchased].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.75


def test_propensity_scores_use_only_events_before_cutoff(spark, data_dir):
    silver_df = read_export(spark, data_dir, "silver_events")
    cutoff = parse_utc("2024-03-01")
    history_df = silver_df.filter(F.col("event_time") < cutoff).repartition(3)
    full_scores, history_scores = (
        collect_sorted_rows(
            predict_purchase_propensity(df, cutoff, timedelta(31)).drop("purchased")
        )
        for df in (silver_df, history_df)
    )
    assert full_scores == history_scores and all(
        0 <= row[-1] <= 1 for row in history_scores
    )
    grouped_by_user = history_df.dropna(subset="user_id").groupBy("user_id")
    purchase_counts_df = grouped_by_user.agg(
        F.count_if(F.col("event_type") == "purchase")
    )
    assert [row[:2] for row in history_scores] == collect_sorted_rows(
        purchase_counts_df
    )


def test_propensity_returns_default_probability_without_training_data(spark):
    scores_df = predict_purchase_propensity(
        events(spark, make_event("a")), parse_utc("2024-01-06"), timedelta(31)
    )
    assert collect_sorted_rows(scores_df) == [(1, 1, False, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, data_root, scale):
    rows = np.array(
        collect_sorted_rows(estimates.payer_segments(spark, f"{data_root}/{scale}")),
        dtype=float,
    )
    log_features = np.log1p(rows[:, 1:4].clip(0))
    labels = rows[:, 4].astype(int)
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in range(4)]
    )
    nearest_labels = ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize(
    "amounts", [[], [5, 5], [1, 1, 10, 100, 1000], [1] * 50 + [2, 3, 4, 5]]
)
def test_segment_count_matches_distinct_amounts_up_to_four(spark, amounts):
    payments_df = events(
        spark,
        *[
            make_event(str(n), user=n, amount=amount)
            for n, amount in enumerate(amounts)
        ],
    )
    assignments = set(
        collect_sorted_rows(segment_payers(payments_df), "net_revenue", "segment")
    )
    assert len(assignments) == len(set(amounts))
    assert {segment for _, segment in assignments} == set(
        range(min(4, len(assignments)))
    )


def test_detects_injected_anomalies_and_ignores_weekly_seasonality(spark):
    injected_counts = {
        (10, "view"): 0,
        (17, "view"): 300,
        (24, "error"): 300,
        (31, "view"): 20,
    }
    rows = [make_event("wrong clock", "1970-01-01", kind="view")]
    for day_offset in range(56):
        day = date(2024, 1, 1) + timedelta(day_offset)
        baseline_count = 20 if day.weekday() >= 5 else 80 + day_offset % 5
        for event_type in ("view", "error"):
            rows += [make_event("e", str(day), kind=event_type)] * injected_counts.get(
                (day_offset, event_type), baseline_count
            )
        rows += [make_event("e", str(day), amount=500 if day_offset == 38 else 10)] * 20
    anomalies_df = detect_metric_anomalies(events(spark, *rows)).filter("is_anomaly")
    assert collect_sorted_rows(
        anomalies_df, "string(event_date)", "event_type", "metric", "anomaly"
    ) == [
        ("1970-01-01", "view", "event_count", "stray_date"),
        ("2024-01-11", "view", "event_count", "outage"),
        ("2024-01-18", "view", "event_count", "spike"),
        ("2024-01-25", "error", "event_count", "error_storm"),
        ("2024-02-01", "view", "event_count", "drop"),
        ("2024-02-08", "purchase", "revenue", "spike"),
    ]


@pytest.mark.parametrize(("pause", "days_after"), [(61, 90), (400, 1)])
def test_long_gap_is_flagged_as_outage_and_surrounding_days_are_scored(
    spark, pause, days_after
):
    days = [
        str(date(2024, 1, 1) + timedelta(n)) for n in range(100 + pause + days_after)
    ]
    active_days = days[:100] + days[-days_after:]
    outage_days = days[100:-days_after]
    rows = [make_event("e", day, kind="view", ingested=day) for day in active_days] * 50
    scored_df = detect_metric_anomalies(
        events(spark, *rows, make_event("wrong clock", "1970-01-01", kind="view"))
    )
    expected = {day: (True, None) for day in active_days} | {
        day: (True, "outage") for day in outage_days
    }
    actual = collect_sorted_rows(
        scored_df, "string(event_date)", "score IS NOT NULL", "anomaly"
    )
    assert actual[0] == ("1970-01-01", False, "stray_date")
    assert actual[1:] == [(day, *expected[day]) for day in days]


def test_anomaly_metrics_count_every_event_and_forecasts_are_finite(spark, data_dir):
    event_counts_df = estimates.daily_metric_anomalies(spark, data_dir).filter(
        "metric = 'event_count'"
    )
    total_events = read_export(spark, data_dir, "silver_events").count()
    assert collect_sorted_rows(event_counts_df, "sum(observed)") == [(total_events,)]
    forecasts = collect_sorted_rows(
        estimates.revenue_forecast(spark, data_dir), "forecast_revenue"
    )
    assert len(forecasts) == 42 and all(math.isfinite(value) for (value,) in forecasts)
