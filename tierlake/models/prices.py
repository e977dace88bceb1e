"""Detect mistyped prices by sigma clipping within each category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, first, greatest, least, lit, log, sqrt

from tierlake.functions.text import is_non_empty
from tierlake.operators.joins import HotKeys, lookup_join, measure_bytes
from tierlake.session import checkpoint

# Prevents floating-point error from clipping a price that lies exactly on a bound.
_TOLERANCE = 1e-9


def _sigma_clip(
    remaining_df: DataFrame, iteration: int, num_stddevs: float
) -> DataFrame:
    """Run one clipping iteration, returning each category's mean log price and updated bounds."""
    # Subtract the previous mean to keep the variance numerically stable for similar prices.
    log_price, weight = log("price"), col("count")
    deviation = log_price - col("mean")
    mean_shift = F.sum(weight * deviation) / F.sum(weight)
    variance = (
        F.sum(weight * deviation * deviation) / F.sum(weight) - mean_shift * mean_shift
    )
    margin = sqrt(greatest(variance, lit(0.0))) * num_stddevs + _TOLERANCE
    mean = first("mean") + mean_shift
    return remaining_df.groupBy("category").agg(
        lit(iteration).alias("removed_in"),
        first("low").alias("old_low"),
        first("high").alias("old_high"),
        greatest(first("low"), mean - margin).alias("low"),
        least(first("high"), mean + margin).alias("high"),
        ((F.min(log_price) < mean - margin) | (F.max(log_price) > mean + margin)).alias(
            "removes"
        ),
        mean.alias("mean"),
    )


def detect_price_outliers(products: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return each category's log-price outliers, with the iteration that removed them.

    Each iteration removes prices more than `num_stddevs` standard deviations from the mean of the
    remaining prices, until none are removed. Iterations run on counts per category and price and
    carry forward only each category's mean and bounds, so `products` is scanned only twice.
    """
    valid_df = products.filter((col("price") > 0) & is_non_empty(col("category")))
    counts_df = checkpoint(valid_df.groupBy("category", "price").count())
    count_hot_keys = HotKeys(counts_df, ["category"])
    product_hot_keys = HotKeys(valid_df, ["category"])
    log_price = log("price")
    in_range = log_price.between(col("low"), col("high"))

    bounds_df = counts_df.groupBy("category").agg(
        avg(log_price).alias("mean"),
        F.min(log_price).alias("low"),
        F.max(log_price).alias("high"),
    )
    lookup_bytes = measure_bytes(bounds_df)
    iterations: list[DataFrame] = []
    while not iterations or not bounds_df.isEmpty():
        remaining_df = lookup_join(
            counts_df, bounds_df, ["category"], "inner", lookup_bytes, count_hot_keys
        )
        iterations.append(
            checkpoint(
                _sigma_clip(
                    remaining_df.filter(in_range), len(iterations) + 1, num_stddevs
                )
            )
        )
        bounds_df = (
            iterations[-1].filter("removes").select("category", "mean", "low", "high")
        )

    history_df = reduce(DataFrame.unionByName, iterations)
    lookup_bytes = measure_bytes(history_df)
    converged_df = history_df.filter(~col("removes")).select(
        "category", "low", "high", exp("mean").alias("typical_price")
    )
    outliers_df = lookup_join(
        valid_df, converged_df, ["category"], "inner", lookup_bytes, product_hot_keys
    )
    outliers_df = outliers_df.filter(~in_range).drop("low", "high")
    # The ranges are nested, so each outlier is between the old and new bounds of exactly one iteration.
    return (
        lookup_join(
            outliers_df,
            history_df,
            ["category"],
            "inner",
            lookup_bytes,
            product_hot_keys,
        )
        .filter(log_price.between(col("old_low"), col("old_high")) & ~in_range)
        .select(*products.columns, "removed_in", "typical_price")
    )
