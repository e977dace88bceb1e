"""Check that every query expressible in SQL exactly matches its DuckDB reference result."""

from __future__ import annotations

import pytest

from tests.support import NO_BROADCAST_CONF, assert_matches_sql, get_physical_plan
from tierlake.queries import (
    catalog,
    files,
    history,
    pipeline,
    quality,
    reports,
    steps,
    streams,
)
from tierlake.session import temporary_settings

SQL_BY_QUERY = {
    pipeline.job_ingest_raw: pipeline.RAW_INVENTORY_SQL,
    pipeline.job_raw_to_silver: pipeline.LATEST_SILVER_SQL,
    pipeline.job_quarantine_orders: pipeline.LATEST_QUARANTINE_SQL,
    pipeline.job_silver_to_gold: pipeline.LATEST_GOLD_SQL,
    pipeline.job_full_run: pipeline.RUN_REPORT_SQL,
    pipeline.job_backfill_history: pipeline.GOLD_HISTORY_SQL,
    pipeline.job_rerun_redelivered: pipeline.LOADS_AFTER_REDELIVERY_SQL,
    pipeline.quality_gate: pipeline.GATED_LOADS_SQL,
    pipeline.quarantine_replay: pipeline.RELEASED_SALES_SQL,
    pipeline.job_custom_rules: pipeline.STRICT_OUTCOMES_SQL,
    pipeline.job_erase_customers: pipeline.LAYERS_AFTER_ERASURE_SQL,
    catalog.sql_export_csv: catalog.EXPORTED_QUARANTINE_SQL,
    catalog.job_publish_catalog: catalog.PUBLISHED_ROWS_SQL,
    catalog.job_reconcile_layers: catalog.LAYER_BALANCE_SQL,
    catalog.sql_to_results: catalog.NET_QUANTITIES_SQL,
    catalog.reconcile_rows: catalog.UNBALANCED_ORDERS_SQL,
    catalog.reconcile_gold_revenue: catalog.REVENUE_BALANCE_SQL,
    files.raw_csv_round_trip: files.STORED_CUSTOMERS_SQL,
    files.csv_scan_typed: files.DELIVERED_ORDERS_SQL,
    files.csv_delivery_check: files.DELIVERY_STATUS_SQL,
    files.csv_schema_drift: files.SCHEMA_DRIFT_SQL,
    files.rejects_by_source_file: files.REJECTS_PER_FILE_SQL,
    files.json_scan_quarantine: files.ARCHIVED_REJECTS_SQL,
    files.job_import_archive: files.ARCHIVED_REASONS_SQL,
    files.quarantine_archive_recheck: files.RECOVERABLE_ARCHIVE_SQL,
    files.latest_partition: files.LATEST_FOLDERS_SQL,
    files.lake_backlog: files.BACKLOG_SQL,
    files.lake_storage_report: files.STORAGE_PER_FOLDER_SQL,
    quality.tag_rejection_reasons: quality.TAGGED_ORDERS_SQL,
    quality.quality_metrics: quality.QUALITY_PER_LOAD_SQL,
    quality.orphan_key_ranking: quality.MISSING_IDS_SQL,
    quality.dimension_key_audit: quality.DUPLICATE_IDS_SQL,
    quality.unreferenced_keys: quality.UNUSED_IDS_SQL,
    quality.repeated_order_audit: quality.DUPLICATE_ORDERS_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    quality.late_order_profile: quality.LATENESS_SQL,
    quality.quarantine_resolution: quality.RESOLVED_REJECTS_SQL,
    quality.quarantined_value: quality.QUARANTINED_VALUE_SQL,
    history.upsert_orders: history.CURRENT_ORDERS_SQL,
    history.upsert_customers: history.CURRENT_CUSTOMERS_SQL,
    history.customer_history: history.CUSTOMER_VERSIONS_SQL,
    history.product_snapshot_changes: history.PRODUCT_CHANGES_SQL,
    reports.sales_by_state_category: reports.OVERALL_GOLD_SQL,
    reports.gold_incremental_merge: reports.CUMULATIVE_GOLD_SQL,
    reports.price_restatement: reports.RESTATED_REVENUE_SQL,
    reports.gold_rollup: reports.ROLLUP_SQL,
    reports.gold_without_repeats: reports.DEDUPLICATED_GOLD_SQL,
    reports.gold_clean_labels: reports.CLEAN_LABEL_GOLD_SQL,
    reports.gold_change_between_loads: reports.CHANGE_BETWEEN_LOADS_SQL,
    reports.monthly_sales: reports.MONTHLY_GOLD_SQL,
    reports.rolling_sales: reports.ROLLING_REVENUE_SQL,
    reports.top_products_by_state: reports.TOP_PRODUCTS_SQL,
    reports.customer_value: reports.CUSTOMER_VALUE_SQL,
    reports.product_revenue_classes: reports.REVENUE_CLASSES_SQL,
    streams.stream_raw_to_silver: streams.ALL_SILVER_SQL,
    streams.stream_quality_metrics: streams.REASON_COUNTS_SQL,
    streams.stream_gold: streams.GOLD_BY_LATEST_SNAPSHOTS_SQL,
    streams.stream_dedup_orders: streams.DISTINCT_ORDERS_SQL,
    streams.stream_daily_orders: streams.DAILY_ORDERS_SQL,
    streams.stream_current_order_totals: streams.CURRENT_PRODUCT_TOTALS_SQL,
    streams.stream_await_customer: streams.PENDING_ORDERS_SQL,
    steps.rule_non_positive_quantity: steps.BAD_QUANTITIES_SQL,
    steps.rule_unknown_customer: steps.UNKNOWN_CUSTOMERS_SQL,
    steps.rule_unknown_product: steps.UNKNOWN_PRODUCTS_SQL,
    steps.split_rejected: steps.REJECTED_ORDERS_SQL,
    steps.split_valid: steps.VALID_ORDERS_SQL,
    steps.enrich_customer: steps.ORDERS_WITH_CUSTOMERS_SQL,
    steps.enrich_product: steps.ORDERS_WITH_PRODUCTS_SQL,
    steps.derive_line_total: steps.LINE_TOTALS_SQL,
    steps.total_valid_sales: steps.TOTAL_SALES_SQL,
    steps.average_ticket: steps.MEASURES_PER_LOAD_SQL,
    steps.sort_gold: steps.SORTED_GOLD_SQL,
    steps.latest_snapshot_load: steps.LATEST_INPUTS_SQL,
    steps.history_scan: steps.STORED_ORDERS_SQL,
    steps.partition_overwrite: steps.RAW_AFTER_REDELIVERY_SQL,
    steps.layer_row_counts: steps.LAYER_SIZES_SQL,
    steps.partition_path_value: steps.LANDING_PLAN_SQL,
    steps.row_to_json: steps.REJECTS_AS_JSON_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_typical_data(spark, small_dir, query):
    result_df = query(spark, small_dir)
    plan = get_physical_plan(result_df)
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plan
    assert_matches_sql(result_df, SQL_BY_QUERY[query], small_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_shuffle_joins_in_non_utc_time_zone(
    spark, awkward_dir, query
):
    session_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with temporary_settings(spark, session_conf):
        assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
