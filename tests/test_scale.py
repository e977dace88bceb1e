"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import NO_BROADCAST_CONF, to_multiset, get_physical_plan
from tierlake.operators.joins import BROADCAST_LIMIT_CONF
from tierlake.plans.ingest import ingest_generated
from tierlake.plans.silver import validate_loads
from tierlake.queries import history, quality, reports, steps
from tierlake.schemas import ORDERS
from tierlake.session import temporary_settings
from tierlake.sources.extract import Extract


def test_gold_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(reports.sales_by_state_category(spark, small_dir))
    scanned_columns = {
        re.sub(r":\w+", "", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }
    assert scanned_columns == {
        "order_id,customer_id,product_id,quantity,ingest_date",
        "customer_id,state,ingest_date",
        "product_id,category,price,ingest_date",
    }


def test_single_load_pushes_down_date_filters_and_avoids_shuffle(spark, small_dir):
    extract = Extract(spark, small_dir)
    plan = get_physical_plan(
        validate_loads(extract, extract.dates(ORDERS)[3:4]).sales()
    )
    assert len(re.findall(r"PushedFilters: \[[^\]]*EqualTo\(ingest_date,", plan)) == 3
    assert "Exchange hashpartitioning" not in plan


def test_value_rule_predicate_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(steps.rule_non_positive_quantity(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(quantity,0\)", plan)


def test_large_dimensions_are_salted_and_only_hot_keys_are_broadcast(
    spark, awkward_dir
):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(reports.gold_rollup(spark, awkward_dir))
    assert len(re.findall(r"SortMergeJoin .*_salt", plan)) == 2
    broadcasts = re.findall(r"BroadcastExchange .*\n(.*)", plan)
    assert broadcasts and all("_hot#" in source for source in broadcasts)


def test_only_silver_uses_shuffle_joins_when_few_keys_are_missing(lake):
    ingest_generated(lake, customers=3000, products=3000, orders=2000)
    dates = lake.dates(ORDERS)
    expected = to_multiset(validate_loads(lake, dates).rejected())
    with temporary_settings(lake.spark, {BROADCAST_LIMIT_CONF: "20000"}):
        validation = validate_loads(lake, dates)
        assert all(
            dimension.has_many_keys for dimension in validation.dimensions.values()
        )
        validation = validation.precounted()
        plans = [
            get_physical_plan(df) for df in (validation.rejected(), validation.sales())
        ]
        assert [
            len(re.findall("SortMergeJoin|ShuffledHashJoin", plan)) for plan in plans
        ] == [0, 2]
        assert to_multiset(validation.rejected()) == expected


@pytest.mark.parametrize(
    "query",
    [
        history.product_snapshot_changes,
        quality.late_order_profile,
        quality.quarantine_resolution,
        quality.quarantine_review_sample,
        reports.customer_value,
        reports.gold_change_between_loads,
        reports.gold_rollup,
        reports.product_revenue_classes,
        reports.rolling_sales,
        reports.top_products_by_state,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_exchange(spark, small_dir, query):
    assert "SinglePartition" not in get_physical_plan(query(spark, small_dir))
