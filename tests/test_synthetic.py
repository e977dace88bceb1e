from __future__ import annotations

from collections import Counter

import pytest

from tests.support import NO_BROADCAST_CONF, to_multiset, connect_duckdb
from tierlake.operators import synthetic
from tierlake.plans.ingest import ingest_generated
from tierlake.plans.silver import raw_to_silver
from tierlake.queries import shared_sql
from tierlake.queries import synthetic as queries
from tierlake.session import temporary_settings
from tierlake.sources.extract import Extract


def assert_binomial_count(count, trials, probability):
    stddev = (trials * probability * (1 - probability)) ** 0.5
    assert abs(count - trials * probability) <= 5 * stddev


def assert_uniform(values, expected_values):
    counts = Counter(values)
    assert set(counts) == set(expected_values)
    for count in counts.values():
        assert_binomial_count(count, counts.total(), 1 / len(expected_values))


def assert_sequential_ids(ids, spark, data_dir, table):
    assert sorted(ids) == list(
        range(1, Extract(spark, data_dir).table(table).count() + 1)
    )


def test_generate_customers(spark, medium_dir):
    ids, names, cities, states = zip(
        *queries.generate_customers(spark, medium_dir).collect()
    )
    assert_sequential_ids(ids, spark, medium_dir, "raw_customers")
    assert_uniform(states, synthetic.STATES)
    assert all(names) and len(set(names)) > 1000
    assert all(cities) and len(set(cities)) > 100


def test_generate_products_samples_category_before_name(spark, medium_dir):
    rows = queries.generate_products(spark, medium_dir).collect()
    assert_sequential_ids(
        [row.product_id for row in rows], spark, medium_dir, "raw_products"
    )
    assert_uniform([row.category for row in rows], synthetic.PRODUCT_NAMES)
    for category, names in synthetic.PRODUCT_NAMES.items():
        assert_uniform([row.name for row in rows if row.category == category], names)
    assert_uniform([(row.price - 40) // 916 for row in rows], range(10))
    assert all(row.price == round(row.price, 2) for row in rows)


def test_generate_orders_injects_independent_anomalies_at_expected_rates(
    spark, medium_dir
):
    extract = Extract(spark, medium_dir)
    customer_count = extract.table("raw_customers").count()
    product_count = extract.table("raw_products").count()
    rows = queries.generate_orders(spark, medium_dir).collect()
    assert_sequential_ids(
        [row.order_id for row in rows], spark, medium_dir, "raw_orders"
    )
    anomaly_counts = Counter(
        (
            row.quantity < 0,
            row.customer_id > customer_count,
            row.product_id > product_count,
        )
        for row in rows
    )
    orphan_rates = {
        (False, False): 0.92,
        (True, False): 0.04,
        (False, True): 0.04,
        (True, True): 0,
    }
    for is_negative, quantity_rate in ((True, 0.05), (False, 0.95)):
        for is_orphan, orphan_rate in orphan_rates.items():
            assert_binomial_count(
                anomaly_counts[is_negative, is_orphan[0], is_orphan[1]],
                len(rows),
                quantity_rate * orphan_rate,
            )
    assert_uniform([abs(row.quantity) for row in rows], range(1, 11))
    order_dates = {row.order_date for row in rows}
    latest_date = extract.table("raw_orders").agg({"ingest_date": "max"}).first()[0]
    assert (len(order_dates), max(order_dates)) == (181, latest_date)


def test_inject_bad_quantity_preserves_other_rows_and_columns(spark, medium_dir):
    rows = queries.inject_bad_quantity(spark, medium_dir).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        Extract(spark, medium_dir).table("raw_orders")
    )
    assert all(row.new_quantity == row.quantity for row in rows if not row.injected)
    bad_quantities = [row.new_quantity for row in rows if row.injected]
    assert_binomial_count(len(bad_quantities), len(rows), 0.05)
    assert_uniform(bad_quantities, range(-10, 0))


@pytest.mark.parametrize("side", ["customer", "product"])
def test_injected_orphan_keys_exceed_max_dimension_id(spark, medium_dir, side):
    key = f"{side}_id"
    ((max_id,),) = (
        connect_duckdb(medium_dir).sql(f"SELECT max({key}) FROM raw_{side}s").fetchall()
    )
    rows = queries.inject_orphan_key(spark, medium_dir).collect()
    assert all(row[f"new_{key}"] == row[key] for row in rows if row.injected != side)
    orphan_keys = [row[f"new_{key}"] for row in rows if row.injected == side]
    assert_binomial_count(len(orphan_keys), len(rows), 0.04)
    assert max_id < min(orphan_keys) and max(orphan_keys) <= max_id + 9999


def test_anomaly_injection_depends_on_seed_not_partitioning(spark):
    orders_df = synthetic.generate_orders(spark, 2000, 100, 50, "2026-01-01")

    def inject_and_collect(df, seed):
        return to_multiset(
            synthetic.inject_anomalies(df, 100, 50, ["order_id"], seed=seed)
        )

    assert inject_and_collect(orders_df.coalesce(1), 1) == inject_and_collect(
        orders_df.repartition(7), 1
    )
    assert inject_and_collect(orders_df, 1) != inject_and_collect(orders_df, 2)


def test_pipeline_detects_exactly_the_injected_anomalies(lake):
    ingest_report = ingest_generated(lake, date="2026-09-01").first()
    silver_report = raw_to_silver(lake).first()
    assert (silver_report.orders_read, silver_report.balanced) == (500, True)
    assert silver_report.bad_quantity == ingest_report.injected_quantity > 0
    assert (
        silver_report.unknown_customer + silver_report.unknown_product
        == ingest_report.injected_key
        > 0
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_duplicate_orders_get_independent_anomalies(spark, awkward_dir, session):
    layer_ctes = shared_sql.build_layer_ctes(newest_snapshots=True)
    statement = f"WITH {layer_ctes} SELECT count(*) FROM checked WHERE NOT rejected"
    with temporary_settings(spark, session):
        counts = queries.injected_anomaly_counts(spark, awkward_dir).first()
    assert [(counts.orders,)] == connect_duckdb(awkward_dir).sql(statement).fetchall()
    assert_binomial_count(counts.injected_quantity, counts.orders, 0.05)
    assert_binomial_count(counts.injected_key, counts.orders, 0.08)
    assert counts.detected_quantity == counts.injected_quantity
    assert counts.detected_key == counts.injected_key
    assert (counts.missed, counts.false_alarms) == (0, 0)
