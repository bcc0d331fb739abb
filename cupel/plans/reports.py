"""Audit and analytics reports over a lakehouse, persisted as separate tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.analytics import finance, payments, sketches, users
from cupel.analytics.anomalies import detect_metric_anomalies
from cupel.analytics.segments import segment_payers
from cupel.analytics.sessions import sessionize
from cupel.audits import accounting, constraints, deliveries, storage
from cupel.events import START_DATE
from cupel.lakehouse import Lakehouse
from cupel.operators import changes, history
from cupel.operators.summary import summary_rollup
from cupel.plans import maintenance, marts, records
from cupel.plans.silver import read_pending_deliveries
from cupel.sinks.table import Table

REPORTS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "loaded_files": lambda lake: accounting.summarize_loaded_files(lake.bronze.read()),
    "column_profile": lambda lake: deliveries.profile_columns(lake.bronze.read()),
    "repeated_deliveries": lambda lake: deliveries.find_duplicate_deliveries(
        lake.bronze.read()
    ),
    "file_lineage": lambda lake: deliveries.compute_file_lineage(lake.bronze.read()),
    "freshness": lambda lake: deliveries.compute_freshness(lake.bronze.read()),
    "completeness": lambda lake: deliveries.compute_completeness(lake.bronze.read()),
    "restatements": lambda lake: history.compute_revenue_restatements(
        lake.bronze.read()
    ),
    "feed_overlap": lambda lake: deliveries.compute_feed_overlap(lake.bronze.read()),
    "hot_keys": lambda lake: sketches.find_hot_keys(
        lake.bronze.read(), ["event_id", "user_id"]
    ),
    "bronze_storage": lambda lake: storage.compute_partition_sizes(
        lake.bronze.read(), "date"
    ),
    "merge_actions": lambda lake: changes.classify_merge_actions(
        *_read_merge_inputs(lake)
    ),
    "merge_impact": lambda lake: changes.compute_partition_impact(
        *_read_merge_inputs(lake)
    ),
    "lookalike_ids": lambda lake: deliveries.find_near_duplicate_ids(
        lake.silver.read()
    ),
    "violations": lambda lake: constraints.find_violations(lake.silver.read()),
    "reconciliation": lambda lake: changes.reconcile_summary(
        lake.gold.read(), lake.silver.read()
    ),
    "anomalies": lambda lake: detect_metric_anomalies(lake.silver.read()),
    "summary_rollup": lambda lake: summary_rollup(lake.silver.read()),
    "user_estimates": lambda lake: sketches.estimate_users_by_period(
        records.refresh_user_sketches(lake).read()
    ),
    "amount_quantiles": lambda lake: sketches.estimate_amount_quantiles(
        lake.silver.read()
    ),
    "calendar_revenue": lambda lake: finance.compute_daily_revenue(lake.silver.read()),
    "monthly_close": lambda lake: finance.compute_monthly_close(lake.silver.read()),
    "top_payers": lambda lake: finance.rank_top_payers(lake.silver.read()),
    "subscriber_movements": lambda lake: finance.compute_subscriber_movements(
        lake.silver.read()
    ),
    "refunds": lambda lake: payments.match_refunds(lake.silver.read()),
    "payment_chains": lambda lake: payments.find_chain_roots(lake.silver.read()),
    "payer_segments": lambda lake: segment_payers(lake.silver.read()),
    "active_users": lambda lake: users.count_active_users(lake.silver.read()),
    "cohorts": lambda lake: users.compute_cohort_retention(lake.silver.read()),
    "identity_groups": lambda lake: users.resolve_identities(lake.silver.read()),
    "sessions": lambda lake: sessionize(lake.silver.read()),
}


def publish_report(lake: Lakehouse, name: str, report_df: DataFrame) -> Table:
    """Write a report to the ``reports`` layer, overwriting the previous version."""
    table = lake.beside_events("reports", name)
    with table.writer() as writer:
        writer.replace(report_df)
    return table


def stage_counts(lake: Lakehouse, start_date: date = START_DATE) -> DataFrame:
    """Reconcile row counts across the stored layers, from Bronze to the mart."""
    layer_dfs = lake.bronze.read(), lake.silver.read(), lake.gold.read()
    staging_df = lake.spark.sql(marts.build_staging_query(lake, start_date))
    return accounting.count_rows_by_stage(
        *layer_dfs, staging_df, lake.revenue.read(), start_date
    )


def compare_lookup_costs(lake: Lakehouse, columns: Sequence[str]) -> DataFrame:
    """Compare the estimated lookup cost per column between Bronze and its clustered copy."""
    layouts = {
        "by_date": lake.bronze,
        "z_order": maintenance.get_clustered_bronze_table(lake),
    }
    cost_dfs = [
        storage.estimate_lookup_cost(table.read(), column).select(
            F.lit(layout).alias("layout"), "*"
        )
        for layout, table in layouts.items()
        for column in columns
    ]
    return reduce(DataFrame.union, cost_dfs)


def _read_merge_inputs(lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    return read_pending_deliveries(lake), lake.silver.read()
