"""Daily time series baselines: weekday seasonality times a linear trend, excluding outliers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import build_join_condition

# Exclude days more than this many median absolute deviations from the median level when fitting.
_OUTLIER_DEVIATIONS = 5


def fill_missing_dates(
    series: DataFrame, daily_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Expand each ``series`` row to every ``event_date`` in the range and left join ``daily_df``."""
    join_keys = [*series.columns, "event_date"]
    calendar = series.withColumn(
        "event_date", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    metric_cols = [name for name in daily_df.columns if name not in join_keys]
    return (
        calendar.alias("calendar")
        .join(
            daily_df.alias("days"),
            build_join_condition("calendar", "days", join_keys),
            "left",
        )
        .select("calendar.*", *metric_cols)
    )


def with_seasonal_baseline(
    daily_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add an ``expected`` column to time series with one row per ``event_date``.

    Rows with a null value are excluded from the fit but still get a prediction, so they can be
    used to forecast. The baseline is 0 for weekdays on which a series is mostly 0.
    """
    series_window = Window.partitionBy(*keys)
    weekday_window = Window.partitionBy(*keys, F.dayofweek("event_date"))
    level = F.col("_level")
    day = F.unix_date("event_date")
    is_inlier = F.col("_deviation") <= _OUTLIER_DEVIATIONS * F.median(
        "_deviation"
    ).over(series_window)
    trend = (
        F.regr_intercept(level, day).over(series_window)
        + F.regr_slope(level, day).over(series_window) * day
    )

    def sum_inliers(column: str) -> Column:
        return F.sum(F.when(level.isNotNull(), F.col(column))).over(weekday_window)

    return (
        daily_df.withColumn(
            "_level", F.try_divide(value_col, F.median(value_col).over(weekday_window))
        )
        .withColumn("_deviation", F.abs(level - F.median(level).over(series_window)))
        .withColumn("_level", F.when(is_inlier, level))
        .withColumn("_trend", F.greatest(F.coalesce(trend, F.lit(1.0)), F.lit(0.0)))
        .withColumn(
            "expected",
            F.col("_trend")
            * F.try_divide(sum_inliers(value_col), sum_inliers("_trend")),
        )
        .fillna(0.0, ["expected"])
        .drop("_level", "_deviation", "_trend")
    )
