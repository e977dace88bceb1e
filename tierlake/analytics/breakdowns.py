"""Gold measures aggregated over all loads, with different groupings from the Gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get,
    grouping_id,
    isnotnull,
    lit,
    struct,
    when,
)

from tierlake.functions.dates import strict_date
from tierlake.functions.money import from_cents, line_total_cents, total
from tierlake.functions.text import clean_label, empty_as_null, is_non_empty
from tierlake.operators.dimensions import Dimension
from tierlake.operators.joins import NO_HOT_KEYS
from tierlake.operators.measures import (
    GOLD_KEYS,
    gold_measures,
    gold_totals,
    totals_by_state_and_category,
    measure_columns,
    rollup_total_aggs,
    sales_total_aggs,
    row_weight,
)
from tierlake.operators.quality import Validation
from tierlake.operators.versions import ORDER_PRECEDENCE, deduplicate_by_precedence
from tierlake.schemas import INGEST_DATE

# Indexed by the `grouping_id` of a cube over state and category.
_GROUPING_LEVELS = ["state_category", "state", "category", "total"]


def rollup_sales(sales_df: DataFrame) -> DataFrame:
    """Compute measures and exact buyer counts by state and category, with subtotals and a total.

    Sales are pre-aggregated to one row per buyer and group because the cube expands each input
    row into four.
    """
    cube_df = (
        gold_totals(sales_df, "customer_id")
        .cube(*GOLD_KEYS)
        .agg(
            get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("level"),
            *rollup_total_aggs(),
            count_distinct("customer_id").alias("buyers"),
        )
    )
    return cube_df.select("level", *GOLD_KEYS, *measure_columns(), "buyers")


def aggregate_with_clean_labels(sales_df: DataFrame) -> DataFrame:
    """Compute measures with spelling variants normalized and missing labels set to UNKNOWN.

    Sales are pre-aggregated so that labels are cleaned once per group instead of once per sale.
    """
    grouped = totals_by_state_and_category(sales_df).groupBy(
        clean_label(col("state")).alias("state_code"),
        clean_label(col("category")).alias("category"),
    )
    return grouped.agg(*rollup_total_aggs()).select(*GOLD_KEYS, *measure_columns())


def aggregate_deduplicated(
    orders_df: DataFrame, customers: Dimension, products: Dimension
) -> DataFrame:
    """Compute measures from each order's latest version, with dimensions deduplicated by ID."""

    def deduplicate_dimension(dimension: Dimension, *precedence: str) -> Dimension:
        keys = [dimension.key, INGEST_DATE]
        return dimension.reduced_to(
            deduplicate_by_precedence(dimension.rows, keys, precedence)
        )

    deduped_dimensions = [
        deduplicate_dimension(customers, "state"),
        deduplicate_dimension(products, "price", "category"),
    ]
    orders_with_id_df = orders_df.filter(isnotnull("order_id"))
    latest_df = deduplicate_by_precedence(
        orders_with_id_df, ["order_id"], [INGEST_DATE, *ORDER_PRECEDENCE]
    )
    return gold_measures(
        Validation(orders_with_id_df, deduped_dimensions).of(latest_df).sales()
    )


def aggregate_by_customer(sales_df: DataFrame) -> DataFrame:
    """Compute each customer's measures, first and last order dates, and top category by revenue."""
    day, category = col("day"), col("category")
    per_category_df = (
        sales_df.filter(isnotnull("customer_id"))
        .withColumn("day", strict_date(col("order_date")))
        .groupBy("customer_id", category)
        .agg(
            *sales_total_aggs(sales_df),
            F.min(day).alias("first_order"),
            F.max(day).alias("last_order"),
        )
    )
    category_sort_key = when(is_non_empty(category), struct(-col("cents"), category))
    return (
        per_category_df.groupBy("customer_id")
        .agg(
            *rollup_total_aggs(),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
        .select(
            "customer_id",
            *measure_columns(),
            "first_order",
            "last_order",
            "top_category",
        )
    )


def restate_revenue(sales_df: DataFrame, products: Dimension) -> DataFrame:
    """Compare booked revenue with revenue restated at the latest prices, per load and category.

    A product's latest price is its minimum price in the latest snapshot, falling back to the
    booked price. Sales are pre-aggregated by product and price so best sellers don't skew the join.
    """
    latest_products = products.newest()
    prices_df = latest_products.rows.groupBy(latest_products.key, INGEST_DATE).agg(
        F.min("price").alias("newest_price")
    )
    weight = row_weight(sales_df)
    product_sales_df = sales_df.groupBy(
        INGEST_DATE,
        empty_as_null(col("category")).alias("category"),
        latest_products.key,
        "price",
    ).agg(
        F.sum(col("quantity") * weight).alias("quantity"),
        F.sum(weight).alias("sales_rows"),
    )
    booked_cents = total(line_total_cents())
    restated_cents = total(line_total_cents(price="restated_price"))
    is_repriced = ~col("restated_price").eqNullSafe(col("price"))
    return (
        latest_products.reduced_to(prices_df)
        .attach(product_sales_df, "left", NO_HOT_KEYS)
        .withColumn("restated_price", coalesce("newest_price", "price"))
        .groupBy(INGEST_DATE, "category")
        .agg(
            from_cents(booked_cents).alias("booked_revenue"),
            from_cents(restated_cents).alias("restated_revenue"),
            from_cents(restated_cents - booked_cents).alias("difference"),
            total(when(is_repriced, col("sales_rows"))).alias("repriced_rows"),
        )
    )
