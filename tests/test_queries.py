"""Compare each built-in query with its reference SQL on sample and edge-case tables."""

import pytest

from cupel.plans.gold import AUDIT_TIMESTAMP_COLUMN
from cupel.queries import (
    finance,
    history,
    layers,
    maintenance,
    merges,
    quality,
    raw_feed,
    users,
)
from cupel.sources.tables import read_export
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    finance.monthly_net_revenue: finance.MONTHLY_CLOSE_SQL,
    finance.payment_chain_roots: finance.CHAIN_ROOTS_SQL,
    finance.refund_matching: finance.MATCHED_REFUNDS_SQL,
    finance.revenue_calendar_rolling: finance.CALENDAR_REVENUE_SQL,
    finance.subscription_movements: finance.SUBSCRIBER_MOVEMENTS_SQL,
    finance.top_paying_users: finance.TOP_PAYERS_SQL,
    history.event_version_history: history.EVENT_VERSIONS_SQL,
    history.gold_as_of_snapshots: history.SUMMARIES_AS_OF_SQL,
    history.revenue_restatement: history.RESTATED_REVENUE_SQL,
    history.silver_as_of: history.EVENTS_AS_OF_SQL,
    history.silver_change_feed: history.NET_CHANGES_SQL,
    history.silver_rollback_loads: history.ROLLED_BACK_EVENTS_SQL,
    layers.daily_revenue_mart: layers.REVENUE_FROM_GOLD_SQL,
    layers.gold_backfill_range: layers.BACKFILLED_SUMMARY_SQL,
    layers.gold_first_load: layers.DAILY_SUMMARY_SQL,
    layers.latest_row_per_user: layers.LATEST_ROW_PER_USER_SQL,
    layers.mapped_feed_to_gold: layers.MAPPED_FEED_SUMMARY_SQL,
    layers.rebuild_from_bronze: layers.REVENUE_FROM_BRONZE_SQL,
    layers.silver_transform: layers.LATEST_VALID_EVENTS_SQL,
    layers.stage_row_counts: layers.ROWS_BY_STAGE_SQL,
    layers.staging_events_view: layers.STAGED_SUMMARY_SQL,
    layers.user_daily_revenue: layers.REVENUE_BY_USER_SQL,
    maintenance.legacy_table_migration: maintenance.MIGRATED_TOTALS_SQL,
    maintenance.replace_partitioned_table: maintenance.TOTALS_BY_DATE_SQL,
    maintenance.scan_time_range: maintenance.EVENTS_IN_RANGE_SQL,
    merges.gold_refresh_affected_dates: merges.REFRESHED_SUMMARY_SQL,
    merges.gold_silver_reconciliation: merges.RECONCILIATION_SQL,
    merges.gold_upsert_changed_only: merges.CHANGED_SUMMARY_SQL,
    merges.merge_match_report: merges.MERGE_ACTIONS_SQL,
    merges.merge_partition_impact: merges.PARTITION_IMPACT_SQL,
    merges.silver_merge: merges.MERGED_EVENTS_SQL,
    quality.bronze_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.data_freshness_report: quality.FRESHNESS_SQL,
    quality.duplicate_delivery_audit: quality.REPEATED_DELIVERIES_SQL,
    quality.event_date_completeness: quality.COMPLETENESS_SQL,
    quality.invalid_row_quarantine: quality.INVALID_ROWS_SQL,
    quality.lookalike_event_ids: quality.LOOKALIKE_IDS_SQL,
    quality.quality_metric_by_run: quality.QUALITY_BY_RUN_SQL,
    quality.quarantine_replay: quality.RECOVERED_EVENTS_SQL,
    quality.silver_cast_columns: quality.CAST_EVENTS_SQL,
    quality.silver_constraint_checks: quality.VIOLATIONS_SQL,
    quality.source_file_lineage: quality.FILE_LINEAGE_SQL,
    raw_feed.corrupt_line_quarantine: raw_feed.FAULTY_LINES_SQL,
    raw_feed.raw_schema_inference: raw_feed.FIELD_TYPES_SQL,
    raw_feed.resent_file_detection: raw_feed.RESENT_FILES_SQL,
    raw_feed.schema_drift_report: raw_feed.SCHEMA_DRIFT_SQL,
    users.active_users_rolling: users.ACTIVE_USERS_SQL,
    users.cohort_revenue_retention: users.COHORT_RETENTION_SQL,
    users.event_summary_rollup: users.SUMMARY_ROLLUP_SQL,
    users.user_sessions: users.SESSIONS_SQL,
}

# These columns hold the processing timestamp, which the reference SQL cannot reproduce.
TIMESTAMP_COLUMN_BY_QUERY = {
    layers.gold_first_load: AUDIT_TIMESTAMP_COLUMN,
    layers.silver_transform: "_silver_processed_at",
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir),
        SQL_BY_QUERY[query],
        data_dir,
        TIMESTAMP_COLUMN_BY_QUERY.get(query),
    )


def test_gold_upsert_sets_audit_timestamp_only_on_upserted_rows(spark, data_dir):
    gold_df = layers.gold_aggregation(spark, data_dir)
    assert_matches_sql(
        gold_df.drop(AUDIT_TIMESTAMP_COLUMN), layers.UPSERTED_SUMMARY_SQL, data_dir
    )
    upserted_df = gold_df.exceptAll(read_export(spark, data_dir, "gold_event_summary"))
    assert_matches_sql(
        upserted_df, layers.DAILY_SUMMARY_SQL, data_dir, AUDIT_TIMESTAMP_COLUMN
    )
