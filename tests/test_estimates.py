"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support import to_multiset, connect_duckdb
from tierlake.analytics.estimates import build_buyer_sketches, estimate_distinct_buyers
from tierlake.audits.profiles import find_hot_keys
from tierlake.queries import quality, reports
from tierlake.queries.shared_sql import ALL_LOADS_CTES, ORDER_COLUMNS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return connect_duckdb(data_dir).sql(f"WITH {ALL_LOADS_CTES} {query}").fetchall()


def test_approx_distinct_buyers_is_within_five_percent(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT state_code, category, count(*), count(DISTINCT customer_id) FROM gold_sales
           WHERE customer_id IS NOT NULL GROUP BY state_code, ROLLUP (category)""",
    )
    rows = reports.approx_distinct_buyers(spark, data_dir).collect()
    actual = {row[:3]: row.buyers for row in rows}
    assert set(actual) == {row[:3] for row in expected}
    for *group, buyers in expected:
        assert actual[tuple(group)] == pytest.approx(buyers, rel=0.05, abs=2)


def test_saturated_sketches_stay_small_and_deduplicate_buyers_across_dates(spark):
    sales_df = spark.range(900_000).selectExpr(
        "id % 400000 AS customer_id",
        "'SP' AS state",
        "'Toys' AS category",
        "concat('2025-01-0', 1 + id % 3) AS ingest_date",
    )
    sketches_df = build_buyer_sketches(sales_df)
    assert sketches_df.agg(F.max(length("buyer_sketch"))).first()[0] < 40_000
    for row in estimate_distinct_buyers(sketches_df).collect():
        assert row.buyers == pytest.approx(400_000, rel=0.03)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT state_code, category, list_sort(list(quantity * price)) FROM gold_sales
           WHERE cents IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in reports.approx_ticket_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for state, category, totals in expected:
        count, *estimates = actual[state, category]
        assert count == len(totals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert totals[min_rank - 1] <= estimate <= totals[max_rank - 1]


def assert_heavy_hitters(hot_keys, exact_counts):
    total = exact_counts.total()
    estimates = {row.id: row.estimated_rows for row in hot_keys}
    assert len(estimates) == len(hot_keys) and {row.total_rows for row in hot_keys} == {
        total
    }
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= math.ceil(0.005 * total)


def test_finds_hot_keys_in_orders(spark, data_dir):
    hot_keys = quality.approx_hot_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id"):
        counts = run_exact_query(
            data_dir, f"SELECT {column}, count(*) FROM raw_orders GROUP BY ALL"
        )
        assert_heavy_hitters(
            [row for row in hot_keys if row.key_column == column], Counter(dict(counts))
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 THEN NULL
                  WHEN id % 250 = 2 THEN -2 ELSE id END AS key"""
    df = spark.range(300_000, numPartitions=6).selectExpr(key_expr)
    counts = Counter(df.toArrow()["key"].to_pylist())
    assert_heavy_hitters(find_hot_keys(df, ["key"]).collect(), counts)


def test_quarantine_review_sample_covers_every_stratum(spark, data_dir):
    rejected_rows = run_exact_query(
        data_dir,
        f"SELECT ingest_date, reasons, {ORDER_COLUMNS} FROM checked WHERE rejected",
    )
    sample = quality.quarantine_review_sample(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in sample) == to_multiset(
        (*stratum, index + 1, size)
        for stratum, size in Counter(row[:2] for row in rejected_rows).items()
        for index in range(min(size, 20))
    )
    assert not to_multiset(row[:2] + row[4:] for row in sample) - to_multiset(
        rejected_rows
    )
