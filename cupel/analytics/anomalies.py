"""Anomaly detection for daily volume and revenue per event type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.analytics.seasonality import fill_missing_dates, with_seasonal_baseline
from cupel.events import START_DATE
from cupel.functions.columns import any_of, field_or_null
from cupel.functions.numbers import zero_if_null
from cupel.operators.revenue import is_revenue
from cupel.operators.summary import SUMMARY_KEY, with_event_date
from cupel.scratch import materialize

# Maximum gap between consecutive event dates in the same run (date range).
_RUN_GAP = "7 days"

# A run counts as real traffic if most of its events were ingested within _TIMELY_DAYS of their
# date, or if its volume reaches _USUAL_DAYS typical days or _LARGE_SHARE of all events.
_TIMELY_DAYS = 7
_USUAL_DAYS = 3
_LARGE_SHARE = 0.1

# Converts median absolute deviation (MAD) to standard deviation for normally distributed noise.
_MAD_TO_STDDEV = 1.4826


def detect_metric_anomalies(events: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score daily ``event_count`` for every event type and ``revenue`` for the revenue types.

    ``score`` is a robust z-score of ``observed`` against ``expected``. When its magnitude reaches
    ``threshold``, ``anomaly`` is ``outage`` (zero observed), ``drop``, ``error_storm`` or
    ``spike``. Every day between the first and last real traffic is scored, so a gap of any length
    shows as an outage but is excluded from the baseline fit. Sparse events outside that range that
    were not ingested near their date are attributed to clock errors and labelled ``stray_date``.
    """
    amount = F.col("amount").cast("double")
    days_late = F.datediff(field_or_null(events, "_ingested_at"), "event_date")
    daily_totals = materialize(
        with_event_date(events)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count("*").alias("events"),
            F.count_if(days_late.between(0, _TIMELY_DAYS)).alias("timely"),
            F.sum("amount").alias("amount"),
            F.sum(amount * amount).alias("squares"),
        )
    )
    active_ranges = _find_active_date_ranges(daily_totals)
    start = active_ranges[0][0]
    end = active_ranges[-1][1]
    calendar = fill_missing_dates(
        daily_totals.select("event_type").distinct(), daily_totals, start, end
    )
    has_traffic = any_of(
        F.col("event_date").between(*bounds) for bounds in active_ranges
    )
    metrics = _build_daily_metrics(calendar).withColumn(
        "learnt", F.when(has_traffic, F.col("observed"))
    )
    scored = _add_anomaly_scores(
        with_seasonal_baseline(metrics, ["event_type", "metric"], "learnt")
    )

    score = F.col("score")
    anomaly = (
        F.when((score <= -threshold) & (F.col("observed") == 0), "outage")
        .when(score <= -threshold, "drop")
        .when((score >= threshold) & (F.col("event_type") == "error"), "error_storm")
        .when(score >= threshold, "spike")
    )
    out_of_range = _build_daily_metrics(
        daily_totals.filter(~F.col("event_date").between(start, end))
    )
    return (
        scored.withColumn("anomaly", anomaly)
        .unionByName(
            out_of_range.withColumn("anomaly", F.lit("stray_date")),
            allowMissingColumns=True,
        )
        .select(*SUMMARY_KEY, "metric", "observed", "expected", "score", "anomaly")
        .withColumn("is_anomaly", F.col("anomaly").isNotNull())
    )


def _build_daily_metrics(daily_totals: DataFrame) -> DataFrame:
    """Unpivot to one row per day, type and metric; ``step`` estimates one event's contribution."""

    def build_metric(name: str, observed_col: str, step: Column) -> Column:
        value = zero_if_null(observed_col).cast("double").alias("observed")
        return F.struct(F.lit(name).alias("metric"), value, step.alias("step"))

    volume = build_metric("event_count", "events", F.lit(1.0))
    revenue = build_metric("revenue", "amount", F.try_divide("squares", "amount"))
    metrics = F.when(is_revenue(), F.array(volume, revenue)).otherwise(F.array(volume))
    return daily_totals.select(*SUMMARY_KEY, F.inline(metrics))


def _add_anomaly_scores(metrics: DataFrame) -> DataFrame:
    """Score residuals after an Anscombe transform, which gives Poisson counts unit variance.

    This avoids flagging rare event types over two or three events. An overdispersed series is
    scaled by its own robust standard deviation instead.
    """
    series_window = Window.partitionBy("event_type", "metric")

    def stabilize_variance(column: str) -> Column:
        shifted_count = F.try_divide(column, "step") + 3 / 8
        return 2 * F.signum(shifted_count) * F.sqrt(F.abs(shifted_count))

    abs_residual = F.when(F.isnotnull("learnt"), F.abs("residual"))
    robust_stddev = _MAD_TO_STDDEV * F.median(abs_residual).over(series_window)
    return (
        metrics.withColumn("step", F.median("step").over(series_window))
        .withColumn(
            "residual", stabilize_variance("observed") - stabilize_variance("expected")
        )
        .withColumn("score", F.col("residual") / F.greatest(robust_stddev, F.lit(1.0)))
    )


def _find_active_date_ranges(daily_totals: DataFrame) -> list[tuple[date, date]]:
    """Return the first and last date of each run of real traffic, in chronological order."""
    sums = F.sum("events").alias("events"), F.sum("timely").alias("timely")
    window = F.session_window(F.col("event_date").cast("timestamp"), _RUN_GAP)
    bounds = F.min("event_date").alias("first"), F.max("event_date").alias("last")
    sum_of_squares = F.sum(F.pow("events", 2)).alias("squares")
    counts_by_date = daily_totals.groupBy("event_date").agg(*sums)
    runs = counts_by_date.groupBy(window).agg(*bounds, *sums, sum_of_squares).collect()
    if not runs:
        return [(START_DATE, START_DATE)]
    # Use the event-weighted mean daily volume, which is robust to sparse outlier dates.
    total = sum(run.events for run in runs)
    typical_volume = sum(run.squares for run in runs) / total
    min_events = min(
        _USUAL_DAYS * typical_volume,
        _LARGE_SHARE * total,
        max(run.events for run in runs),
    )
    active_runs = [
        run for run in runs if run.events >= min_events or 2 * run.timely > run.events
    ]
    return sorted((run.first, run.last) for run in active_runs)
