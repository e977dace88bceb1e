"""Product revenue rankings and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, first, isnotnull, when

from tierlake.functions.money import from_cents, safe_divide
from tierlake.operators.measures import GOLD_KEYS, select_gold_sales, sales_total_aggs
from tierlake.operators.ranking import with_running_totals, top_n_per_group

# Cumulative revenue thresholds in percent. A product gets the first class whose threshold
# exceeds the combined share of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def top_products(sales_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue per state and category, with their revenue share.

    Each group's total is included as an extra row ranked ahead of its products, so sales are
    scanned once and only the top rows from each task reach the window.
    """
    product_keys = [*GOLD_KEYS, "product_id"]
    totals_df = (
        select_gold_sales(sales_df)
        .filter(isnotnull("product_id"))
        .groupingSets([product_keys, GOLD_KEYS], *product_keys)
        .agg(*sales_total_aggs(sales_df))
    )
    order_by = [isnotnull("product_id"), desc("cents"), "product_id"]
    cents, rank = col("cents"), col("rank")
    group_cents = first(cents).over(Window.partitionBy(*GOLD_KEYS).orderBy(rank))
    return (
        top_n_per_group(totals_df, GOLD_KEYS, order_by, n + 1)
        .select(
            *GOLD_KEYS,
            (rank - 1).alias("rank"),
            "product_id",
            from_cents(cents).alias("revenue"),
            "items_sold",
            safe_divide(cents, group_cents).alias("revenue_share"),
        )
        .filter(rank > 0)
    )


def classify_products_abc(sales_df: DataFrame) -> DataFrame:
    """Return the rank, cumulative share and ABC class of each product with positive revenue."""
    cents = col("cents")
    running_total = col("running_total")
    grand_total = col("grand_total")
    revenue_df = (
        sales_df.filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(*sales_total_aggs(sales_df))
        .select("product_id", cents)
        .filter(cents > 0)
    )
    class_exprs = [
        when((running_total - cents) * 100 < grand_total * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return with_running_totals(
        revenue_df, [desc("cents"), "product_id"], "cents"
    ).select(
        "product_id",
        from_cents(cents).alias("revenue"),
        "rank",
        safe_divide(running_total, grand_total).alias("cumulative_share"),
        coalesce(*class_exprs).alias("revenue_class"),
    )
