"""The Gold measures: revenue, orders, items and average ticket.

They are computed in two steps. *Totals* are exact and additive, so they can be stored, merged
across loads and rolled up. *Measures* are derived from totals last, because rounded averages
are not additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, isnotnull, lit, when
from pyspark.sql.types import LongType

from tierlake.functions.money import (
    CENTS_TYPE,
    divide_cents,
    from_cents,
    line_total_cents,
    total,
)
from tierlake.functions.text import is_non_empty
from tierlake.schemas import WEIGHT, build_schema

GOLD_KEYS = ("state_code", "category")

TOTALS_SCHEMA = build_schema(
    cents=CENTS_TYPE,
    order_count=LongType(),
    items_sold=LongType(),
    sales_rows=LongType(),
)


def select_gold_sales(sales: DataFrame) -> DataFrame:
    """Filter to sales with a state and a category, and rename `state` to Gold's `state_code`."""
    has_gold_keys = is_non_empty(col("state")) & is_non_empty(col("category"))
    return sales.filter(has_gold_keys).withColumnRenamed("state", "state_code")


def row_weight(sales: DataFrame) -> Column:
    """Return the number of sales each row represents: 1, except for `Validation.weighted_sales`."""
    return col(WEIGHT) if WEIGHT in sales.columns else lit(1)


def sales_total_aggs(sales: DataFrame) -> list[Column]:
    """Return the aggregations for sales totals. `order_count` excludes rows with a null `order_id`."""
    weight = row_weight(sales)
    units = col("quantity") * weight
    return [
        total(line_total_cents(units)).alias("cents"),
        total(when(isnotnull("order_id"), weight)).alias("order_count"),
        total(units).alias("items_sold"),
        total(weight).alias("sales_rows"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return the aggregations that roll totals up to a coarser grain."""
    return [total(name).alias(name) for name in TOTALS_SCHEMA.fieldNames()]


def measure_columns() -> list[Column]:
    """Return the four published measures, derived from the totals columns."""
    cents = col("cents")
    order_count = col("order_count")
    return [
        from_cents(cents).alias("revenue"),
        order_count,
        col("items_sold"),
        from_cents(divide_cents(cents, order_count)).alias("avg_ticket"),
    ]


def totals_by_state_and_category(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate sales totals by state and category, including rows where either is missing."""
    return sales.groupBy(*extra_keys, "state", "category").agg(*sales_total_aggs(sales))


def gold_totals(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the Gold totals in exact cents. Spark pushes the filter down below the joins."""
    return select_gold_sales(totals_by_state_and_category(sales, *extra_keys))


def gold_measures(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the Gold measures grouped by `extra_keys`, state and category."""
    return gold_totals(sales, *extra_keys).select(
        *extra_keys, *GOLD_KEYS, *measure_columns()
    )


def gold_sort_order() -> list[Column]:
    """Return the Gold sort order: state, then revenue descending, then category."""
    return [asc("state_code"), desc("revenue"), asc("category")]
