"""Tests for jobs that rewrite existing tables: replay, erasure, compaction and merges."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests import shop
from tests.shop import DAY_1, DAY_2, DAY_3
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    data_files,
    make_df,
    to_local_path,
    get_physical_plan,
    stopping,
)
from tierlake.plans import current, pipeline
from tierlake.plans.compaction import compact_silver
from tierlake.plans.deliveries import ingest_deliveries
from tierlake.plans.erasure import erase_customers
from tierlake.plans.gold import merge_cumulative_gold
from tierlake.plans.ingest import ingest_generated, land
from tierlake.plans.replay import replay_quarantine
from tierlake.queries.history import CURRENT_CUSTOMERS_SQL, CURRENT_ORDERS_SQL
from tierlake.schemas import (
    CUSTOMERS,
    GOLD_SALES,
    INGEST_DATE,
    ORDERS,
    QUARANTINED_ORDERS,
    SILVER_SALES,
)
from tierlake.session import temporary_settings
from tierlake.sources.catalog import publish_tables, read_catalog_table
from tierlake.sources.extract import Extract
from tierlake.sources.filesystem import HadoopFileSystem
from tierlake.sources.keyed import KeyedTable
from tierlake.sources.lake import DataLake
from tierlake.sources.staging import StagedChange
from tierlake.sources.versioned import BucketedTable


@pytest.fixture
def late_customer(lake):
    """Return a lake with two processed loads and a later snapshot that adds their missing customer."""
    shop.seed_lake(lake, DAY_1, DAY_2)
    pipeline.backfill(lake)
    customer_rows = [*shop.CUSTOMER_ROWS, (99, "Rui", "Belém", "PA")]
    land(
        lake,
        CUSTOMERS,
        make_df(lake.spark, CUSTOMERS, shop.with_ingest_dates(customer_rows, DAY_3)),
    )
    return lake


def assert_replayed_once(lake):
    remaining = [
        (*order, reasons)
        for order, reasons in shop.REJECTED_ORDERS.items()
        if order[0] != 4
    ]
    assert to_multiset(lake.read(QUARANTINED_ORDERS)) == to_multiset(
        shop.with_ingest_dates(remaining, DAY_1, DAY_2)
    )
    assert lake.read(SILVER_SALES).count() == 18
    expected_gold = [*shop.GOLD_ROWS, ("PA", "Home", 10.0, 1, 1, 10.0)]
    assert to_multiset(lake.read(GOLD_SALES)) == to_multiset(
        shop.with_ingest_dates(expected_gold, DAY_1, DAY_2)
    )


def test_replay_moves_orders_to_original_silver_partitions_exactly_once(late_customer):
    original_files = data_files(late_customer, SILVER_SALES, DAY_1)
    replayed_df = replay_quarantine(late_customer).select(
        "order_id", "state", INGEST_DATE
    )
    assert to_multiset(replayed_df) == to_multiset(
        shop.with_ingest_dates([(4, "PA")], DAY_1, DAY_2)
    )
    assert replay_quarantine(late_customer).count() == 0
    assert_replayed_once(late_customer)
    assert original_files < data_files(late_customer, SILVER_SALES, DAY_1)
    assert not list((to_local_path(late_customer.root) / "_staging").iterdir())


@pytest.mark.parametrize(
    ("owner", "method", "after"),
    [(StagedChange, "apply", False), (HadoopFileSystem, "move", True)],
)
def test_interrupted_replay_does_not_lose_or_duplicate_orders(
    late_customer, owner, method, after
):
    with stopping(owner, method, after=after):
        replay_quarantine(late_customer)
    replay_quarantine(late_customer)
    assert_replayed_once(late_customer)


def test_replay_skips_loads_held_by_quality_gate(late_customer):
    pipeline.backfill(late_customer, last=DAY_1, max_reject_rate=0.1)
    assert [row.ingest_date for row in replay_quarantine(late_customer).collect()] == [
        DAY_2
    ]


def test_replay_releases_archived_rejects_and_refreshes_catalog_tables(
    late_customer, database
):
    lake = late_customer
    archived_row = (20, 99, 10, 1, None, [shop.CUSTOMER], "2024-05-01")
    land(
        lake,
        QUARANTINED_ORDERS,
        make_df(lake.spark, QUARANTINED_ORDERS, [archived_row]),
    )
    publish_tables(lake, database)

    def get_row_counts():
        return [
            read_catalog_table(lake.spark, database, t).count()
            for t in (QUARANTINED_ORDERS, SILVER_SALES, GOLD_SALES)
        ]

    assert get_row_counts() == [13, 16, 8]
    assert replay_quarantine(lake).count() == 3
    assert get_row_counts() == [10, 19, 10]
    compact_silver(lake)
    assert get_row_counts() == [10, 19, 10]


def test_erasure_recovers_from_crash_and_removes_name_from_all_files(
    late_customer, database
):
    lake, spark = late_customer, late_customer.spark
    replay_quarantine(lake)
    current.merge_customers(lake, lake.read(CUSTOMERS))
    publish_tables(lake, database, [SILVER_SALES])
    sales = to_multiset(read_catalog_table(spark, database, SILVER_SALES))
    unaffected_files = data_files(lake, CUSTOMERS, DAY_1)
    ids_df = make_df(spark, "customer_id long", [(99,), (99,), (None,), (12345,)])
    with stopping(
        DataLake, "replace", when=lambda target, *args: target is lake, after=True
    ):
        erase_customers(lake, ids_df)
    report_df = erase_customers(lake, ids_df)

    assert sum(row.erased_rows for row in report_df.collect()) == 3
    redacted_sales = (
        (*s[:5], None, None, *s[7:]) if s[1] == 99 else s for s in sales.elements()
    )
    assert to_multiset(
        read_catalog_table(spark, database, SILVER_SALES)
    ) == to_multiset(redacted_sales)
    assert data_files(lake, CUSTOMERS, DAY_1) == unaffected_files
    for path in to_local_path(lake.root).rglob("part-*"):
        content = (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else None
        )
        assert "Rui" not in (path.read_text() if content is None else str(content))


def test_erasure_redacts_rejected_records_containing_customer_id(lake):
    # These customers are synthetic test data.
    header = ",".join(CUSTOMERS.columns)
    partition_dir = f"{CUSTOMERS.path}/{INGEST_DATE}={DAY_1}"
    contents = [f"{header}\n99,Rui\n99,Rui\n990,Eva\n", "name;customer_id\nRui;099\n"]
    files = [
        (f"{partition_dir}/{index}.csv", content)
        for index, content in enumerate(contents)
    ]
    rejects_root = ingest_deliveries(
        lake, make_df(lake.spark, "file_path string, content string", files)
    )
    rejects_path = f"{rejects_root}/{CUSTOMERS.name}"
    ids_df = make_df(lake.spark, "customer_id long", [(99,)])
    original_metadata = to_multiset(
        lake.spark.read.parquet(rejects_path).drop("record")
    )
    with stopping(
        HadoopFileSystem,
        "touch",
        when=lambda _, path: path.endswith("_READY"),
        after=True,
    ):
        erase_customers(lake, ids_df)
    erase_customers(lake, ids_df)

    rejects_df = lake.spark.read.parquet(rejects_path)
    assert to_multiset(rejects_df.drop("record")) == original_metadata
    assert to_multiset(rejects_df.select("record")) == to_multiset(
        [(None,), (None,), (None,), ("990,Eva",)]
    )
    files_after_erasure = set(to_local_path(rejects_path).iterdir())
    erase_customers(lake, ids_df)
    assert set(to_local_path(rejects_path).iterdir()) == files_after_erasure


@pytest.fixture
def scattered(lake):
    ingest_generated(lake, orders=60_000, date=DAY_1)
    ingest_generated(lake, orders=200, date=DAY_2)
    pipeline.backfill(lake)
    lake.replace(SILVER_SALES, lake.read(SILVER_SALES).repartition(12), [DAY_1, DAY_2])
    return lake


def test_compaction_uses_target_file_size_and_preserves_rows(scattered):
    expected = to_multiset(scattered.read(SILVER_SALES))
    total_bytes = sum(
        path.stat().st_size for path in data_files(scattered, SILVER_SALES, DAY_1)
    )
    report_df = compact_silver(scattered, total_bytes // 3 + 1)
    file_counts_df = report_df.select(INGEST_DATE, "files_before", "files_after")
    assert to_multiset(file_counts_df) == to_multiset([(DAY_1, 12, 3), (DAY_2, 12, 1)])
    file_sizes = [
        path.stat().st_size for path in data_files(scattered, SILVER_SALES, DAY_1)
    ]
    assert len(file_sizes) == 3 and max(file_sizes) < sum(file_sizes) * 0.6

    day_1_files = data_files(scattered, SILVER_SALES, DAY_1)
    compact_silver(scattered, total_bytes // 3 + 1)
    compact_silver(scattered, sum(file_sizes) // 2 + 1)
    assert data_files(scattered, SILVER_SALES, DAY_1) == day_1_files

    day_2_files = data_files(scattered, SILVER_SALES, DAY_2)
    assert {row.files_after for row in compact_silver(scattered).collect()} == {1}
    assert data_files(scattered, SILVER_SALES, DAY_2) == day_2_files
    assert to_multiset(scattered.read(SILVER_SALES)) == expected


def test_compaction_recovers_from_crash_that_left_partition_empty(scattered):
    expected = to_multiset(scattered.read(SILVER_SALES))
    original_replace = DataLake.replace

    def crash_during_replace(lake, *args):
        if lake.root != scattered.root:
            return original_replace(lake, *args)
        for path in data_files(lake, SILVER_SALES, DAY_1):
            path.unlink()
        raise SimulatedCrash

    with patch.object(DataLake, "replace", crash_during_replace), pytest.raises(
        SimulatedCrash
    ):
        compact_silver(scattered)
    assert {row.files_after for row in compact_silver(scattered).collect()} == {1}
    assert to_multiset(scattered.read(SILVER_SALES)) == expected


@pytest.mark.parametrize(
    ("table", "merge", "statement"),
    [
        (ORDERS, current.merge_orders, CURRENT_ORDERS_SQL),
        (CUSTOMERS, current.merge_customers, CURRENT_CUSTOMERS_SQL),
    ],
    ids=["orders", "customers"],
)
def test_merges_are_idempotent_and_order_independent(
    lake, awkward_dir, table, merge, statement
):
    extract = Extract(lake.spark, awkward_dir)
    source_df = extract.table(table.name)
    dates = extract.dates(table)
    for batch_dates in (dates[1:2], dates[2:], dates[:2], dates[2:3]):
        merged_df = merge(lake, source_df.filter(col(INGEST_DATE).isin(batch_dates)))
    assert_matches_sql(merged_df, statement, awkward_dir)
    if table is ORDERS:
        assert to_multiset(lake.read(current.ORDERS_WITHOUT_ID)) == to_multiset(
            source_df.filter("order_id IS NULL")
        )


@pytest.mark.parametrize("partitions", ["3", "8", "20"])
def test_merge_shuffles_only_incoming_rows(lake, partitions):
    customers_df = make_df(
        lake.spark, CUSTOMERS, [(n, "Ana", None, "PE", DAY_1) for n in range(100)]
    )
    expected = to_multiset(current.merge_customers(lake, customers_df))
    plans, original_write = [], BucketedTable.write

    def capture_plan_and_write(table, df):
        plans.append(get_physical_plan(df))
        original_write(table, df)

    with temporary_settings(lake.spark, {"spark.sql.shuffle.partitions": partitions}):
        with patch.object(BucketedTable, "write", capture_plan_and_write):
            assert to_multiset(current.merge_customers(lake, customers_df)) == expected
    plan_above_scan, bucketed_marker, _ = plans[0].partition("Bucketed: true")
    assert bucketed_marker and "Exchange" not in plan_above_scan
    assert (
        len(
            list(
                to_local_path(lake.root).glob("processed/current_customers/*/*.parquet")
            )
        )
        == 2 * 8
    )
    assert not lake.spark.catalog.listTables()


def test_bucket_count_scales_with_table_size(spark, tmp_path):
    df = spark.range(1000)
    table = BucketedTable(
        spark, str(tmp_path), df.schema.toNullable(), "id", bucket_bytes=600
    )
    table.write(df.repartition(8, "id"))
    table.write(table.read())
    assert table.buckets > 8 and to_multiset(table.read()) == to_multiset(df)


def test_small_merges_do_not_rewrite_existing_order_files(lake):
    def make_orders_df(ids, date):
        return make_df(lake.spark, ORDERS, [(n, 1, 1, 1, None, date) for n in ids])

    current.merge_orders(lake, make_orders_df(range(500), DAY_1))
    original_files = set(
        to_local_path(lake.root).glob("processed/current_orders/*/*.parquet")
    )
    current.merge_orders(lake, make_orders_df([7, 500], DAY_3))
    merged_df = current.merge_orders(lake, make_orders_df([7, 501], DAY_2))
    assert all(path.exists() for path in original_files)
    assert current.current_orders_table(lake).stored_rows == 503
    assert merged_df.count() == 502 and merged_df.filter("order_id = 7").first()[
        -2:
    ] == (DAY_1, DAY_3)


def test_small_key_lookup_pushes_down_range_filters(spark, tmp_path):
    ids_df = spark.range(100_000)
    table = KeyedTable(
        spark, str(tmp_path), ids_df.schema, "id", lambda df: df.distinct()
    )
    table.add(ids_df)
    candidates_df = table.entries_near(
        make_df(spark, "id long", [(5,), (7,), (99_000,)])
    )
    assert sorted(row.id for row in candidates_df.collect()) == [5, 6, 7, 99_000]
    assert "GreaterThanOrEqual(id,99000)" in get_physical_plan(candidates_df)


def test_cumulative_gold_retracts_replaced_load_and_drops_empty_groups(lake):
    sales_df = shop.validation(lake.spark).sales()
    for _ in range(2):
        assert to_multiset(
            merge_cumulative_gold(lake, sales_df, [DAY_1])
        ) == to_multiset(shop.GOLD_ROWS)
    day_2_sales_df = sales_df.filter("state = 'PE'").withColumn(INGEST_DATE, lit(DAY_2))
    doubled_row = ("PE", "Home", 80.0, 6, 8, 13.33)
    assert doubled_row in merge_cumulative_gold(lake, day_2_sales_df, [DAY_2]).collect()
    assert (
        merge_cumulative_gold(lake, sales_df.limit(0), [DAY_1]).collect()
        == shop.GOLD_ROWS[:1]
    )
