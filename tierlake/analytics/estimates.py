"""Non-additive metrics (distinct counts and quantiles) approximated with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from tierlake.operators.measures import GOLD_KEYS, select_gold_sales, row_weight
from tierlake.schemas import INGEST_DATE

# 2^15 HyperLogLog registers: at most 32 KiB per sketch, and a standard error of 0.6%.
BUYER_SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(sales_df: DataFrame) -> DataFrame:
    """Return the sales count and a mergeable HLL sketch of buyers per load, state and category."""
    sales_with_customer_df = select_gold_sales(sales_df).filter(
        isnotnull("customer_id")
    )
    return sales_with_customer_df.groupBy(INGEST_DATE, *GOLD_KEYS).agg(
        F.sum(row_weight(sales_df)).alias("sales_rows"),
        hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyer_sketch"),
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches across loads to estimate distinct buyers per state and category.

    The result also includes a subtotal row for each state, with a null category.
    """
    return sketches_df.groupingSets([GOLD_KEYS, ["state_code"]], *GOLD_KEYS).agg(
        F.sum("sales_rows").alias("sales_rows"),
        hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
    )


def estimate_line_total_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of line totals per state and category.

    The sketch does not support weights, so the input must have one row per sale.
    """
    estimates = percentile_approx(
        "line_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    priced_df = select_gold_sales(sales_df).filter(isnotnull("line_total"))
    return priced_df.groupBy(*GOLD_KEYS).agg(
        count("*").alias("sales_rows"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
