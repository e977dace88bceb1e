"""Test the ML jobs against brute-force results or held-out data. Inline rows are synthetic."""

from __future__ import annotations

import datetime
import math
import random
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.support import NO_BROADCAST_CONF, to_multiset, connect_duckdb, make_df
from tierlake.models import categories, duplicates, forecast, prices, repairs, segments
from tierlake.operators.dimensions import Dimension
from tierlake.operators.quality import Validation
from tierlake.queries import models as queries
from tierlake.queries import shared_sql as sql
from tierlake.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tierlake.session import temporary_settings
from tierlake.sources.extract import Extract
from tierlake.sources.raw import get_point_in_time_dimensions
from tierlake.sources.extract import Extract

DATE = "2025-01-01"


@pytest.fixture(
    params=[("medium_dir", {}), ("awkward_dir", NO_BROADCAST_CONF)], ids=lambda p: p[0]
)
def data_dir(request, spark):
    fixture_name, conf = request.param
    with temporary_settings(spark, conf):
        yield request.getfixturevalue(fixture_name)


def brute_force_clusters(customers):
    def normalize(text):
        return re.sub(r"[ \t\r\n]+", " ", (text or "").lower()).strip(" ")

    cluster_by_id, first_id_by_match_key = {}, {}
    for customer_id, name, city, *_ in customers:
        if customer_id is not None:
            cluster_by_id.setdefault(customer_id, {customer_id})
            if normalize(name) and normalize(city):
                matched_id = first_id_by_match_key.setdefault(
                    (normalize(name), normalize(city)), customer_id
                )
                merged = cluster_by_id[customer_id] | cluster_by_id[matched_id]
                cluster_by_id.update(dict.fromkeys(merged, merged))
    return to_multiset(
        (customer_id, min(members), len(members))
        for customer_id, members in cluster_by_id.items()
    )


def test_customer_clusters(spark, data_dir):
    customers = Extract(spark, data_dir).table(CUSTOMERS.name).collect()
    clusters_df = queries.duplicate_customer_clusters(spark, data_dir)
    assert to_multiset(clusters_df) == brute_force_clusters(customers)


def test_clustering_handles_long_transitive_chain_and_skewed_match_key(spark):
    chain_rows = [
        (n + step, " ZÉ  Lu", f"town {n}", None, DATE)
        for n in range(60)
        for step in (0, 1)
    ]
    hot_key_rows = [(n, "zé\tlu", "Town 59", None, DATE) for n in range(100, 1600)]
    rows = (
        chain_rows
        + hot_key_rows
        + [(7000, "a b", "c", None, DATE), (7001, "a", "b c", None, DATE)]
    )
    clusters_df = duplicates.cluster_duplicate_customers(
        make_df(spark, CUSTOMERS, rows)
    )
    assert to_multiset(clusters_df) == brute_force_clusters(rows)


def brute_force_outliers(products):
    rows_by_category = defaultdict(list)
    for product_id, _, category, price, date in products:
        if category and price and price > 0:
            rows_by_category[category].append(
                (math.log(price), (date, category, product_id, price))
            )
    outliers, typical_prices = [], {}
    for category, rows in rows_by_category.items():
        for iteration in range(1, len(rows) + 2):
            log_prices = [log_price for log_price, _ in rows]
            mean, threshold = (
                statistics.fmean(log_prices),
                3 * statistics.pstdev(log_prices) + 1e-9,
            )
            outliers += [
                (*row, iteration)
                for log_price, row in rows
                if abs(log_price - mean) > threshold
            ]
            rows = [
                (log_price, row)
                for log_price, row in rows
                if abs(log_price - mean) <= threshold
            ]
            if len(rows) == len(log_prices):
                break
        typical_prices[category] = math.exp(mean)
    return to_multiset(outliers), typical_prices


def assert_outliers(outliers_df, products):
    expected, typical_prices = brute_force_outliers(products)
    columns = [
        "ingest_date",
        "category",
        "product_id",
        "price",
        "removed_in",
        "typical_price",
    ]
    rows = outliers_df.select(columns).collect()
    assert to_multiset(row[:-1] for row in rows) == expected
    assert all(
        row.typical_price == pytest.approx(typical_prices[row.category], rel=1e-12)
        for row in rows
    )


def test_price_outliers(spark, data_dir):
    products = Extract(spark, data_dir).table(PRODUCTS.name).collect()
    assert_outliers(queries.price_outliers(spark, data_dir), products)


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_masked_outliers_and_prices_exactly_at_threshold(spark, session):
    prices_by_category = {
        "nested": [10.0] * 1500 + [10.01, 10.01, 11.0, 500.0, 1e100],
        "on the limit": [9000.0] * 9 + [9000.01],
        "just beyond": [9000.0] * 10 + [9000.01],
        "constant": [0.1] * 7,
    }
    rows = [
        (None, None, category, price, DATE)
        for category, values in prices_by_category.items()
        for price in values
    ]
    with temporary_settings(spark, session):
        assert_outliers(
            prices.detect_price_outliers(make_df(spark, PRODUCTS, rows)), rows
        )


def assert_good_segments(rows):
    features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    non_constant = np.ptp(features, axis=0) > 0
    features = (features - features.mean(axis=0))[:, non_constant] / features.std(
        axis=0
    )[non_constant]
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_segments_are_compact_and_features_match_sql(spark, medium_dir):
    rows = queries.customer_segments(spark, medium_dir).collect()
    statement = f"""
        WITH {sql.ALL_LOADS_CTES}
        SELECT customer_id, count(*), {sql.REVENUE},
               (SELECT max(ingest_date) FROM raw_orders)::DATE - max(ingest_date)::DATE
        FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        connect_duckdb(medium_dir).sql(statement).fetchall()
    )
    assert_good_segments(rows)


def test_segmentation_handles_constant_features_and_customers_in_one_grid_cell(spark):
    rows = [(n, 1, 1e6 + n, 0) for n in range(200)] + [(200, 1, -5.0, 0)]
    schema = "customer_id long, sales_rows long, revenue double, idle_days int"
    assert_good_segments(
        segments.segment_customers(make_df(spark, schema, rows)).collect()
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_customers_than_segments(spark, count):
    schema = "customer_id long, sales_rows long, revenue double, idle_days int"
    activity_df = make_df(spark, schema, [(n, n + 1, 1.0, 0) for n in range(count)])
    assert (
        len({row.segment for row in segments.segment_customers(activity_df).collect()})
        == count
    )


def test_category_predictions_are_accurate_on_held_out_products(spark, medium_dir):
    rows = queries.fill_missing_category(spark, medium_dir).collect()
    statement = """SELECT product_id, name, price, category FROM raw_products
                   WHERE ingest_date = (SELECT max(ingest_date) FROM raw_products)"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        connect_duckdb(medium_dir).sql(statement).fetchall()
    )
    labelled_rows = [row for row in rows if row.category]
    assert (
        statistics.mean(row.predicted_category == row.category for row in labelled_rows)
        >= 0.8
    )
    assert {row.predicted_category for row in rows} <= {
        row.category for row in labelled_rows
    }
    assert all(
        row.filled_category == (row.category or row.predicted_category) for row in rows
    )


@pytest.mark.parametrize("own_id", [9, None])
def test_category_prediction_does_not_leak_own_label(spark, own_id):
    schema = "product_id long, name string, price double, category string"
    own_rows = [(own_id, "Odd Kite", 5.0, "Secret")] * 50
    other_rows = [
        (1, "Red Kite", 5.0, "Toys"),
        (2, "Saw", 900.0, "Tools"),
        (3, None, None, ""),
    ]
    with temporary_settings(spark, NO_BROADCAST_CONF):
        predictions = categories.fill_categories(
            make_df(spark, schema, own_rows + other_rows)
        ).collect()
    assert [
        row.predicted_category for row in predictions if row.product_id == own_id
    ] == ["Toys"] * 50
    assert [row.filled_category for row in predictions if row.product_id == 3] == [
        "Secret"
    ]
    single_product_df = categories.fill_categories(make_df(spark, schema, own_rows))
    assert to_multiset(
        single_product_df.select("predicted_category", "filled_category")
    ) == {(None, "Secret"): 50}


def test_forecast_outperforms_recent_average_baseline(spark, medium_dir):
    rows = queries.forecast_daily_sales(spark, medium_dir).collect()
    absolute_error = sum(abs(row.forecast - row.actual_sales) for row in rows)
    assert absolute_error <= 0.9 * sum(
        abs(row.baseline - row.actual_sales) for row in rows
    )


def test_forecast_rows_actuals_and_baselines_match_sql(spark, data_dir):
    statement = f"""
        WITH {sql.ALL_LOADS_CTES},
        cutoff AS (SELECT max(ingest_date)::DATE - 28 AS day FROM raw_orders),
        placed AS (
            SELECT state, {sql.parse_strict_date("order_date")} - (SELECT day FROM cutoff) AS ahead
            FROM sales WHERE state IS NOT NULL),
        states AS (
            SELECT state, count(*) FILTER (ahead > -28) / 28 AS baseline,
                   unnest(range(1, 29))::INT AS step
            FROM placed WHERE ahead <= 0 GROUP BY state)
        SELECT state, (SELECT day FROM cutoff) + step,
               (SELECT count(*) FROM placed p WHERE p.state = s.state AND ahead = step), baseline
        FROM states s"""
    rows = queries.forecast_daily_sales(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        connect_duckdb(data_dir).sql(statement).fetchall()
    )
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_fits_trend_and_seasonality_and_ignores_outlier_dates_and_future_sales(
    spark,
):
    cutoff = datetime.date(2025, 6, 30)

    def expected_sales(day):
        return round((120 + day) * (2 if day % 7 == 3 else 1))

    def make_sales_df(days):
        dates = [
            str(cutoff + datetime.timedelta(n))
            for n in days
            for _ in range(expected_sales(n))
        ]
        rows = [("SP", date) for date in [*dates, "1970-01-01", "2025-01-15"]]
        return make_df(spark, "state string, order_date string", rows)

    forecast_rows = forecast.forecast_sales(
        make_sales_df(range(-69, 1)), str(cutoff)
    ).collect()
    for row in forecast_rows:
        assert row.forecast == pytest.approx(
            expected_sales((row.order_day - cutoff).days), rel=0.05
        )
    backtest_rows = forecast.forecast_sales(
        make_sales_df(range(-69, 29)), str(cutoff)
    ).collect()
    assert {row.order_day: row.forecast for row in backtest_rows} == pytest.approx(
        {row.order_day: row.forecast for row in forecast_rows}
    )


def test_forecast_adapts_to_recent_level_shift(spark):
    cutoff = datetime.date(2025, 6, 30)
    daily_counts = {day: 90 if -70 < day <= -7 else 40 for day in range(-181, 1)}
    dates = [
        str(cutoff + datetime.timedelta(day))
        for day, n in daily_counts.items()
        for _ in range(n)
    ]
    sales_df = make_df(
        spark, "state string, order_date string", [("SP", date) for date in dates]
    )
    forecast_rows = forecast.forecast_sales(sales_df, str(cutoff)).collect()
    assert all(40 <= row.forecast < 55 for row in forecast_rows)


def test_forecast_uses_full_sales_history(spark):
    cutoff = datetime.date(2025, 6, 30)

    def forecast_total(early_daily_sales):
        daily_counts = {
            day: 50 if day > -280 else early_daily_sales for day in range(-363, 1)
        }
        rows = [
            ("SP", str(cutoff + datetime.timedelta(day)), n)
            for day, n in daily_counts.items()
        ]
        sales_df = make_df(spark, "state string, order_date string, weight long", rows)
        return sum(
            row.forecast
            for row in forecast.forecast_sales(sales_df, str(cutoff)).collect()
        )

    assert forecast_total(50) == pytest.approx(28 * 50)
    assert forecast_total(20) > 28 * 50 + 1


def test_typo_variants_are_within_edit_distance_one(spark):
    ids_df = make_df(spark, "id long", [(123,), (2**63 - 1,), (None,)])
    rows = repairs.generate_typo_variants(ids_df, "id").collect()
    variants = {row.variant for row in rows if row.id == 123}
    assert {123, 12, 23, 213, 132, 193, 1234, 9123} <= variants
    assert not {321, 1, 199, 12345} & variants
    assert (2**63 - 1, 2**63 - 2) in rows


def test_mistyped_product_ids_are_recovered_from_purchase_history(spark):
    rng = random.Random(5)
    product_ids = rng.sample(range(1000, 10_000), 2000)
    purchase_history = {customer: rng.sample(product_ids, 5) for customer in range(200)}
    orders = [
        (None, c, p, 1, None, DATE)
        for c, purchased_ids in purchase_history.items()
        for p in purchased_ids
    ]
    expected_ids = {}
    for customer, purchased_ids in purchase_history.items():
        digits = list(str(purchased_ids[0]))
        digits[rng.randrange(4)] = rng.choice("123456789")
        if (mistyped_id := int("".join(digits))) not in product_ids:
            orders.append((customer, customer, mistyped_id, 1, None, DATE))
            expected_ids[customer] = purchased_ids[0]

    def make_dimension(name, ids):
        df = make_df(
            spark, f"{name}_id long, ingest_date string", [(key, DATE) for key in ids]
        )
        return Dimension.measure(name, f"{name}_id", df)

    dimensions = [
        make_dimension("customer", purchase_history),
        make_dimension("product", product_ids),
    ]
    validation = Validation(make_df(spark, ORDERS, orders), dimensions)
    suggestions = repairs.suggest_repairs(
        validation.rejected(), validation.valid(), *dimensions
    ).collect()
    for row in suggestions:
        assert row.evidence == ("none" if row.rivals else "similar_id_and_history")
    assert len(suggestions) == len(expected_ids) > 100
    assert (
        statistics.mean(
            row.suggested_id == expected_ids[row.order_id] for row in suggestions
        )
        >= 0.95
    )


def test_repairs_return_one_row_per_orphan_key_and_suggest_only_existing_ids(
    spark, data_dir
):
    rows = queries.suggest_orphan_repairs(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    for name in ("customer", "product"):
        suggestions = [row for row in rows if row.dimension == name]
        orphans_sql = (
            f"SELECT {sql.ORDER_COLUMNS}, ingest_date FROM checked WHERE unknown_{name}"
        )
        expected = connection.sql(f"WITH {sql.ALL_LOADS_CTES} {orphans_sql}").fetchall()
        assert to_multiset(row[1:7] for row in suggestions) == to_multiset(expected)
        latest_snapshot_sql = (
            f"FROM raw_{name}s QUALIFY ingest_date = max(ingest_date) OVER ()"
        )
        current_ids = {
            row[0] for row in connection.sql(latest_snapshot_sql).fetchall()
        } - {None}
        for row in suggestions:
            assert (row.suggested_id in current_ids) == (row.evidence != "none")
            assert (row[f"{name}_id"] in current_ids) == (row.evidence == "listed_now")


def test_phone_order_suggestions_match_corrections_or_abstain(spark, medium_dir):
    extract = Extract(spark, medium_dir)
    validation = Validation(
        extract.table(ORDERS.name), get_point_in_time_dimensions(extract, attributes=())
    )
    phone_validation = validation.of(extract.table("phone_orders"))
    suggestions_df = repairs.suggest_repairs(
        phone_validation.rejected(), validation.valid(), *validation.dimensions.values()
    )
    corrections = {
        row.order_id: row
        for row in phone_validation.valid().dropna(subset="order_id").collect()
    }
    rows = [row for row in suggestions_df.collect() if row.order_id in corrections]
    hits = [
        row.suggested_id == corrections[row.order_id][f"{row.dimension}_id"]
        for row in rows
        if row.evidence not in ("none", "listed_now")
    ]
    assert len(hits) > 100 and statistics.mean(hits) >= 0.8
    assert any(row.evidence == "none" and row.rivals > 0 for row in rows)
    assert all(row.rivals == 0 for row in rows if row.evidence == "similar_id")
