from __future__ import annotations

import pytest

from tests import shop
from tests.shop import DAY_1
from tests.support import to_multiset
from tierlake.audits.rejects import aggregate_quality_metrics
from tierlake.operators.measures import gold_measures, gold_sort_order
from tierlake.operators.quality import ORDER_RULES, Validation, ValueRule
from tierlake.schemas import INGEST_DATE, SILVER_SALES


def test_splits_valid_and_rejected_orders_with_all_reasons_in_rule_order(spark):
    validation = shop.validation(spark)
    assert to_multiset(validation.valid()) == to_multiset(
        shop.with_ingest_dates(shop.VALID_ORDERS, DAY_1)
    )
    assert to_multiset(validation.rejected()) == to_multiset(
        (*order, DAY_1, reasons) for order, reasons in shop.REJECTED_ORDERS.items()
    )


def test_metrics_count_an_order_under_every_failed_rule(spark):
    metrics = aggregate_quality_metrics(shop.validation(spark).tagged()).first()
    assert tuple(metrics) == (14, 3, 3, 2, 1, 6, 8, 1, 6 / 14)


def test_gold_handles_null_labels_ids_and_prices(spark):
    sales_df = shop.validation(spark).sales()
    assert set(sales_df.columns) == {*SILVER_SALES.columns, INGEST_DATE}
    assert (
        gold_measures(sales_df).orderBy(*gold_sort_order()).collect() == shop.GOLD_ROWS
    )


def test_duplicate_customer_key_fans_out_sales_but_not_rejects(spark):
    validation = shop.validation(spark, [*shop.CUSTOMER_ROWS, shop.CUSTOMER_ROWS[0]])
    assert (validation.rejected().count(), validation.sales().count()) == (6, 11)


def test_weighted_sales_produce_same_gold_without_join_fan_out(spark):
    validation = shop.validation(
        spark, shop.CUSTOMER_ROWS + shop.CUSTOMER_ROWS[:1] * 999
    )
    sales_df = validation.sales()
    weighted_df = validation.weighted_sales()
    assert (sales_df.count(), weighted_df.count()) == (3005, 8)
    assert to_multiset(gold_measures(weighted_df)) == to_multiset(
        gold_measures(sales_df)
    )


def test_dimension_join_is_null_safe(spark):
    validation = shop.validation(
        spark, [*shop.CUSTOMER_ROWS, (None, "Walk-in", None, "RJ")]
    )
    assert (validation.rejected().count(), validation.sales().count()) == (5, 9)


def test_additional_rule_applies_to_both_rejects_and_sales(spark):
    default_validation = shop.validation(spark)
    rules = [*ORDER_RULES, ValueRule("no_id", "no order id", "order_id IS NULL")]
    strict_validation = Validation(
        default_validation.rows, list(default_validation.dimensions.values()), rules
    )
    assert (
        strict_validation.rejected().count(),
        strict_validation.sales().count(),
    ) == (7, 7)


def test_rule_with_missing_dimension_raises(spark):
    with pytest.raises(ValueError, match="customer"):
        Validation(shop.validation(spark).rows)
