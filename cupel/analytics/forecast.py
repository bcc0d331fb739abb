"""Daily revenue forecasting."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.analytics.seasonality import fill_missing_dates, with_seasonal_baseline
from cupel.events import REVENUE_TYPES
from cupel.functions.numbers import zero_if_null, safe_divide
from cupel.operators.revenue import is_revenue
from cupel.operators.summary import SUMMARY_KEY, with_event_date
from cupel.sources.tables import between


def forecast_revenue(
    events: DataFrame, start: date, cutoff: date, horizon: int = 14
) -> DataFrame:
    """Forecast each revenue type for ``horizon`` days starting at ``cutoff``.

    Trains only on dates in ``[start, cutoff)``. For evaluation, each row also includes the actual
    revenue and the training-period mean as a naive baseline.
    """
    if start >= cutoff or horizon < 1:
        raise ValueError(
            "a forecast needs at least one day to learn from and one to predict"
        )
    end = cutoff + timedelta(horizon)
    revenue = between(
        events.filter(is_revenue()),
        *(datetime.combine(day, time.min) for day in (start, end)),
    )
    daily_totals = (
        with_event_date(revenue)
        .groupBy(*SUMMARY_KEY)
        .agg(F.sum("amount").alias("amount"))
    )
    event_types = events.sparkSession.tvf.explode(F.lit(list(REVENUE_TYPES))).toDF(
        "event_type"
    )

    train_revenue = F.when(F.col("event_date") < cutoff, zero_if_null("amount"))
    mean = safe_divide(
        F.sum(train_revenue).over(Window.partitionBy("event_type")),
        F.lit((cutoff - start).days),
    )
    series = fill_missing_dates(
        event_types, daily_totals, start, end - timedelta(1)
    ).withColumns({"known": train_revenue.cast("double"), "baseline_revenue": mean})
    return (
        with_seasonal_baseline(series, ["event_type"], "known")
        .filter(F.col("event_date") >= cutoff)
        .select(
            *SUMMARY_KEY,
            zero_if_null("amount").alias("actual_revenue"),
            "baseline_revenue",
            F.col("expected").alias("forecast_revenue"),
        )
    )
