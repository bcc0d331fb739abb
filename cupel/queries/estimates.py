"""Sketch and ML model queries. Results are approximate, so the tests measure their accuracy."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import sketches
from cupel.analytics.anomalies import detect_metric_anomalies
from cupel.analytics.forecast import forecast_revenue
from cupel.analytics.propensity import predict_purchase_propensity
from cupel.analytics.segments import segment_payers
from cupel.plans.records import refresh_user_sketches
from cupel.queries.workspace import lakehouse_from_silver
from cupel.sources.tables import read_export


def approx_unique_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and merge them to estimate distinct users over longer periods."""
    return sketches.estimate_users_by_period(
        refresh_user_sketches(lakehouse_from_silver(spark, data_dir)).read()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of ``amount`` per month and revenue type."""
    return sketches.estimate_amount_quantiles(
        read_export(spark, data_dir, "silver_events")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event, user and device IDs that each account for at least 0.5% of Bronze rows."""
    bronze = read_export(spark, data_dir, "bronze_events")
    return sketches.find_hot_keys(bronze, ["event_id", "user_id", "device_id"])


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2023, 11, 1),
    cutoff: date = date(2024, 3, 18),
) -> DataFrame:
    """Return a two-week revenue forecast per event type, alongside the actuals."""
    return forecast_revenue(
        read_export(spark, data_dir, "silver_events"), since, cutoff
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 1),
    horizon: timedelta = timedelta(days=31),
) -> DataFrame:
    """Return each known user's purchase probability within ``horizon`` and the actual outcome."""
    return predict_purchase_propensity(
        read_export(spark, data_dir, "silver_events"), cutoff, horizon
    )


def payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster paying users into four segments."""
    return segment_payers(read_export(spark, data_dir, "silver_events"))


def daily_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume and revenue per event type with the baseline and flag anomalies."""
    return detect_metric_anomalies(read_export(spark, data_dir, "silver_events"))
