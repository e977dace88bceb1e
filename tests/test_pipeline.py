from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests import shop
from tests.shop import DAY_1, DAY_2, DAY_3, DAYS
from tests.support import to_multiset, data_files, make_df, to_local_path, stopping
from tierlake.audits.reconciliation import (
    reconcile_loads,
    reconcile_orders,
    reconcile_revenue,
    reconcile_tables,
)
from tierlake.operators.quality import ValueRule
from tierlake.plans import pipeline
from tierlake.plans.gold import silver_to_gold
from tierlake.plans.ingest import land
from tierlake.plans.progress import is_held
from tierlake.plans.replay import replay_quarantine
from tierlake.plans.silver import raw_to_silver, validate_loads, write_gated
from tierlake.queries.catalog import job_file_lineage_audit, limit_preview
from tierlake.queries.synthetic import job_simulate_lake
from tierlake.schemas import (
    GOLD_SALES,
    ORDERS,
    PRODUCTS,
    QUARANTINED_ORDERS,
    RAW_TABLES,
    SILVER_SALES,
)
from tierlake.sources.catalog import publish_tables, read_catalog_table, get_results_dir
from tierlake.sources.extract import Extract
from tierlake.sources.lake import DataLake

DERIVED_TABLES = (QUARANTINED_ORDERS, SILVER_SALES, GOLD_SALES)


def land_orders(lake, rows, *dates):
    land(
        lake, ORDERS, make_df(lake.spark, ORDERS, shop.with_ingest_dates(rows, *dates))
    )


def read_derived_tables(lake):
    return [to_multiset(lake.read(table)) for table in DERIVED_TABLES]


def list_partition_files(lake, date):
    return [data_files(lake, table, date) for table in (ORDERS, *DERIVED_TABLES)]


def test_full_run_reports_latest_load_and_is_idempotent(lake, database):
    tables = shop.make_raw_tables(lake.spark, DAY_2, DAY_3)
    expected_report = [(DAY_3, DAY_1, DAY_1, 14, 3, 3, 2, 6, 8, 8, 60.25, 4, True)]
    assert pipeline.run_pipeline(lake, database, tables).collect() == expected_report
    first_run_output = read_derived_tables(lake)
    assert pipeline.run_pipeline(lake, database, tables).collect() == expected_report
    assert read_derived_tables(lake) == first_run_output


def test_failed_stage_skips_downstream_stages(lake, database):
    tables = shop.make_raw_tables(lake.spark, DAY_1)
    del tables[PRODUCTS]
    with pytest.raises(FileNotFoundError, match="products"):
        pipeline.run_pipeline(lake, database, tables)
    assert lake.dates(GOLD_SALES) == [] and not lake.spark.catalog.databaseExists(
        database
    )


def test_gold_partition_is_single_sorted_file(lake):
    shop.seed_lake(lake, DAY_1)
    raw_to_silver(lake)
    silver_to_gold(lake)
    (file,) = data_files(lake, GOLD_SALES, DAY_1)
    stored_rows = pq.ParquetFile(file).read().to_pylist()
    assert [tuple(row.values()) for row in stored_rows] == shop.GOLD_ROWS


def test_empty_latest_silver_partition_produces_empty_gold(lake):
    with pytest.raises(FileNotFoundError):
        silver_to_gold(lake)
    shop.seed_lake(lake, DAY_1)
    raw_to_silver(lake)
    land_orders(lake, list(shop.REJECTED_ORDERS), DAY_2)
    assert raw_to_silver(lake).first().valid == 0
    assert silver_to_gold(lake).count() == 0
    assert lake.dates(GOLD_SALES) == [DAY_2]


def test_daily_run_uses_latest_prices_and_backfill_uses_point_in_time_prices(lake):
    shop.seed_lake(lake, DAY_2)
    land(
        lake,
        PRODUCTS,
        make_df(lake.spark, PRODUCTS, [(10, "Lamp", "Home", 100.0, DAY_3)]),
    )
    assert raw_to_silver(lake).first().total_sales == 600
    pipeline.backfill(lake)
    assert to_multiset(lake.read(GOLD_SALES)) == to_multiset(
        shop.with_ingest_dates(shop.GOLD_ROWS, DAY_2)
    )


def test_backfill_respects_date_range_and_reconciliation_detects_skipped_load(
    lake, database
):
    shop.seed_lake(lake, *DAYS)
    assert pipeline.backfill(lake, first=DAY_3) == [DAY_3]
    files_before = list_partition_files(lake, DAY_3)
    assert pipeline.backfill(lake, DAY_2, DAY_2) == [DAY_2]
    assert list_partition_files(lake, DAY_3) == files_before

    publish_tables(lake, database)
    audit_args = (lake.spark, database, get_results_dir(lake))
    assert reconcile_tables(*audit_args).collect() == [(42, 16, 12, 28, False)]
    assert reconcile_tables(*audit_args, DAY_2).collect() == [(14, 8, 6, 14, True)]
    layers = [lake.read(table) for table in (ORDERS, SILVER_SALES, QUARANTINED_ORDERS)]
    assert reconcile_loads(*layers, DAY_1).collect() == [(DAY_1, 14, 0, 0, -14, False)]


def test_row_reconciliation_detects_mismatch_when_counts_match(lake):
    shop.seed_lake(lake, DAY_1)
    pipeline.backfill(lake)
    land_orders(lake, [*shop.ORDER_ROWS[:-1], (70, 1, 10, 1, None)], DAY_1)
    layers = [lake.read(table) for table in (ORDERS, SILVER_SALES, QUARANTINED_ORDERS)]
    assert reconcile_loads(*layers).first().balanced
    assert to_multiset(
        reconcile_orders(*layers).select("order_id", "surplus")
    ) == to_multiset([(7, 1), (70, -1)])


def test_revenue_reconciliation_detects_stale_gold(lake):
    shop.seed_lake(lake, DAY_1)
    pipeline.backfill(lake)
    audit_df = reconcile_revenue(lake.read(SILVER_SALES), lake.read(GOLD_SALES))
    assert audit_df.collect() == [(DAY_1, 60.25, 50.25, 10.0, 0.0, 2)]
    land_orders(lake, shop.VALID_ORDERS[:1], DAY_1)
    raw_to_silver(lake)
    audit_df = reconcile_revenue(lake.read(SILVER_SALES), lake.read(GOLD_SALES))
    assert audit_df.collect() == [(DAY_1, 20.0, 50.25, 0.0, 0.0, 0)]


def test_redelivery_overwrites_and_adds_partitions_in_all_catalog_tables(
    lake, database
):
    shop.seed_lake(lake, DAY_2, DAY_3)
    pipeline.backfill(lake)
    publish_tables(lake, database)
    assert read_catalog_table(lake.spark, database, QUARANTINED_ORDERS).count() == 12
    files_before = list_partition_files(lake, DAY_3)

    corrected_df = make_df(
        lake.spark, ORDERS, shop.with_ingest_dates(shop.VALID_ORDERS[:1], DAY_1, DAY_2)
    )
    assert pipeline.reprocess_redelivered_loads(lake, corrected_df) == [DAY_1, DAY_2]
    assert list_partition_files(lake, DAY_3) == files_before
    assert [
        read_catalog_table(lake.spark, database, table).count()
        for table in DERIVED_TABLES
    ] == [6, 10, 6]


@pytest.mark.parametrize("failing", DERIVED_TABLES, ids=lambda table: table.name)
def test_resume_finishes_interrupted_run_without_rewriting_completed_partitions(
    lake, failing
):
    shop.seed_lake(lake, *DAYS)
    pipeline.backfill(lake, last=DAY_1)
    files_before = list_partition_files(lake, DAY_1)
    with stopping(DataLake, "replace", when=lambda _, table, *args: table is failing):
        pipeline.backfill(lake, DAY_2, DAY_2)

    assert pipeline.resume(lake) == [DAY_2, DAY_3]
    assert pipeline.resume(lake) == []
    assert list_partition_files(lake, DAY_1) == files_before
    assert [sum(rows.values()) for rows in read_derived_tables(lake)] == [18, 24, 12]
    assert to_multiset(lake.read(GOLD_SALES)) == to_multiset(
        shop.with_ingest_dates(shop.GOLD_ROWS, *DAYS)
    )


def test_resume_detects_landed_but_unprocessed_redelivery(lake):
    shop.seed_lake(lake, DAY_1, DAY_2)
    pipeline.backfill(lake)
    land_orders(lake, shop.VALID_ORDERS, DAY_1)
    assert pipeline.resume(lake) == [DAY_1]
    assert lake.read(QUARANTINED_ORDERS, [DAY_1]).count() == 0


def test_resume_detects_rerun_interrupted_after_quarantine_write(lake):
    shop.seed_lake(lake, DAY_1)
    pipeline.backfill(lake)
    land(
        lake,
        PRODUCTS,
        make_df(
            lake.spark, PRODUCTS, shop.with_ingest_dates(shop.PRODUCT_ROWS[:1], DAY_1)
        ),
    )
    with stopping(
        DataLake, "replace", when=lambda _, table, *args: table is SILVER_SALES
    ):
        pipeline.backfill(lake)
    assert pipeline.resume(lake) == [DAY_1]
    assert (lake.read(QUARANTINED_ORDERS).count(), lake.read(SILVER_SALES).count()) == (
        9,
        5,
    )


def test_backfill_of_many_dates_writes_one_file_per_partition(lake):
    dates = [f"2026-{month}-{day}" for month in (10, 11) for day in range(10, 30)]
    shop.seed_lake(lake, *dates)
    pipeline.backfill(lake)
    assert {
        len(files) for date in dates for files in list_partition_files(lake, date)
    } == {1}
    assert to_multiset(lake.read(GOLD_SALES)) == to_multiset(
        shop.with_ingest_dates(shop.GOLD_ROWS, *dates)
    )


def test_quality_gate_holds_and_unpublishes_loads_strictly_above_threshold(lake):
    valid_rows = shop.VALID_ORDERS[:1]
    invalid_rows = list(shop.REJECTED_ORDERS)[:1]
    shop.seed_lake(lake, DAY_1, DAY_2)
    land_orders(lake, valid_rows * 71 + invalid_rows * 29, DAY_3)
    pipeline.backfill(lake, last=DAY_1)

    assert to_multiset(
        write_gated(lake, validate_loads(lake, DAYS), DAYS, 0.29)
    ) == to_multiset(
        [
            (DAY_1, 14, 6, "held", 0),
            (DAY_2, 14, 6, "held", 0),
            (DAY_3, 100, 29, "published", 71),
        ]
    )
    assert lake.read(QUARANTINED_ORDERS).count() == 41 and DAY_2 not in lake.dates(
        SILVER_SALES
    )
    pipeline.resume(lake)
    assert {row.ingest_date for row in lake.read(GOLD_SALES).collect()} == {DAY_3}

    pipeline.backfill(lake, DAY_2, DAY_2, max_reject_rate=0.5)
    assert not is_held(lake, DAY_2) and lake.read(SILVER_SALES, [DAY_2]).count() == 8


def test_interrupted_daily_run_resumes_with_original_snapshots_and_load(lake, database):
    tables = shop.make_raw_tables(lake.spark, DAY_1, DAY_2)
    new_products_df = make_df(
        lake.spark, PRODUCTS, [(10, "Lamp", "Home", 100.0, DAY_3)]
    )
    tables[PRODUCTS] = tables[PRODUCTS].union(new_products_df)
    with stopping(
        DataLake, "replace", when=lambda _, table, *args: table is SILVER_SALES
    ):
        pipeline.run_pipeline(lake, database, tables)
    assert pipeline.resume(lake) == [DAY_2]
    resumed_output = read_derived_tables(lake)
    assert pipeline.run_pipeline(lake, database, tables).first().total_sales == 600
    assert read_derived_tables(lake) == resumed_output


@pytest.mark.parametrize("stage", ["silver_to_gold", "publish"])
def test_resumed_daily_run_publishes_and_reports_once(lake, database, stage):
    with stopping(pipeline, stage):
        pipeline.run_pipeline(lake, database, shop.make_raw_tables(lake.spark, DAY_2))
    land(
        lake,
        PRODUCTS,
        make_df(lake.spark, PRODUCTS, [(10, "Lamp", "Home", 100.0, DAY_3)]),
    )
    pipeline.resume(lake)
    assert pipeline.resume(lake) == []
    assert read_catalog_table(lake.spark, database, GOLD_SALES).count() == 4
    reports_df = lake.spark.read.parquet(f"{get_results_dir(lake)}/run_*")
    assert reports_df.collect() == [
        (DAY_2, DAY_1, DAY_1, 14, 3, 3, 2, 6, 8, 8, 60.25, 4, True)
    ]


def test_interrupted_gated_run_resumes_with_original_threshold(lake):
    shop.seed_lake(lake, DAY_1)
    land_orders(lake, shop.VALID_ORDERS, DAY_2)
    with stopping(
        DataLake, "replace", when=lambda _, table, *args: table is SILVER_SALES
    ):
        pipeline.backfill(lake, max_reject_rate=0.1)
    assert pipeline.resume(lake) == [DAY_1, DAY_2]
    assert is_held(lake, DAY_1) and lake.dates(GOLD_SALES) == [DAY_2]


def test_custom_rules_overwrite_silver_and_quarantine_and_apply_to_replay(lake):
    shop.seed_lake(lake, DAY_1)
    pipeline.backfill(lake)
    rules = [ValueRule("bulk", "more than two", "quantity > 2")]
    dates = pipeline.backfill(lake, rules=rules)
    assert replay_quarantine(lake).count() == 0
    report = pipeline.report_loads(lake, dates, rules=rules).first()
    assert (report.bulk, report.rejected, report.silver_rows) == (2, 2, 12)
    assert lake.read(SILVER_SALES).filter("order_id = 6").first()[5:12] == (None,) * 7


def test_sub_cent_prices_are_rounded_only_after_aggregation(lake):
    shop.seed_lake(lake)
    product_rows = [
        (10, "Pin", "Office", 0.014, DAY_1),
        (11, "Clip", "Home", 0.00125, DAY_1),
    ]
    land(lake, PRODUCTS, make_df(lake.spark, PRODUCTS, product_rows))
    land_orders(
        lake,
        [(1, 1, 10, 1000, None), (2, 1, 11, 50, None), (3, 1, 11, 50, None)],
        DAY_1,
    )
    assert raw_to_silver(lake).first().total_sales == 14.12
    gold_df = silver_to_gold(lake).select("revenue", "avg_ticket")
    assert to_multiset(gold_df) == to_multiset([(14, 14), (0.12, 0.06)])


def test_simulated_lake_reconciles_and_matches_injected_error_rates(spark, small_dir):
    report = job_simulate_lake(spark, small_dir).first()
    extract = Extract(spark, small_dir)
    row_counts = [extract.table(table.name).count() for table in RAW_TABLES]
    assert [report.customer_rows, report.product_rows, report.raw_rows] == row_counts
    assert report.balanced and report.gold_orders == report.silver_rows
    for count, rate in zip(report[4:8], (0.28, 0.1, 0.1, 0.1)):
        assert (
            abs(count - rate * row_counts[-1])
            <= 5 * (row_counts[-1] * rate * (1 - rate)) ** 0.5
        )


def test_lineage_queries_trace_orders_to_source_files(spark, small_dir):
    orders = to_multiset(
        Extract(spark, small_dir).table(ORDERS.name).select("order_id", "ingest_date")
    )
    lineage_rows = job_file_lineage_audit(spark, small_dir).collect()
    preview_rows = limit_preview(spark, small_dir).collect()
    assert to_multiset(row[:2] for row in lineage_rows) == orders
    assert (
        len(preview_rows) == 20
        and to_multiset(row[:2] for row in preview_rows) <= orders
    )
    for path, size in {row[2:] for row in lineage_rows + preview_rows}:
        assert to_local_path(path).stat().st_size == size
