"""Predict product categories from names and prices with naive Bayes.

The model is count-based, so a product's own contribution can be subtracted exactly. This gives
leave-one-out predictions by product id without training a model per fold, so accuracy on labelled
products is a true held-out accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    map_values,
    regexp_extract_all,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tierlake.functions.text import empty_as_null, is_non_empty
from tierlake.operators.joins import UNBOUNDED_BYTES, HotKeys, lookup_join
from tierlake.session import checkpoint, get_shuffle_partitions

# Pseudo-count added to each feature, split across categories in proportion to their priors.
SMOOTHING = 8.0

_PRICE_BUCKET_WIDTH = 0.5
_BIAS_FEATURE = "*"
_ITEM_KEYS = ("product_id", "_description")
_SCORE_SCALE = 1e9


def _features() -> Column:
    """Return the name tokens, a log-price bucket and a bias feature whose counts give the prior."""
    tokens = regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    price_bucket = floor(log("price") / _PRICE_BUCKET_WIDTH).cast("string")
    base_features = array(lit(_BIAS_FEATURE), concat(lit("price:"), price_bucket))
    return array_compact(array_union(base_features, coalesce(tokens, base_features)))


def _with_product_label_counts(
    features_df: DataFrame, labelled_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each item's features to its own product's label counts, per feature and overall.

    The counts are stored in map columns, so the joins do not fan out with the number of labels.
    """
    product_counts_df = (
        labelled_df.groupBy("product_id", "feature", "label")
        .agg(F.sum("count").alias("count"))
        .groupBy("product_id", "feature")
        .agg(map_from_entries(collect_list(struct("label", "count"))).alias("by_self"))
    )
    product_totals_df = product_counts_df.filter(
        col("feature") == _BIAS_FEATURE
    ).select(
        "product_id",
        col("by_self").alias("own_labels"),
        aggregate(
            map_values("by_self"), lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("own_rows"),
    )
    item_features_df = features_df.select(*_ITEM_KEYS, "feature").distinct()
    item_features_df = lookup_join(
        item_features_df,
        product_counts_df,
        ["product_id", "feature"],
        "left",
        UNBOUNDED_BYTES,
        hot_keys,
    )
    return lookup_join(
        item_features_df,
        product_totals_df,
        ["product_id"],
        "left",
        UNBOUNDED_BYTES,
        hot_keys,
    )


def _leave_one_out_counts(features_df: DataFrame) -> DataFrame:
    """Compute feature-label counts and label priors for each item, excluding its own product."""
    labelled_df = features_df.filter(is_non_empty(col("label")))
    model_df = checkpoint(
        labelled_df.groupBy("feature", "label").agg(F.sum("count").alias("by_all"))
    )
    label_counts_df = model_df.filter(col("feature") == _BIAS_FEATURE)
    total_rows = label_counts_df.agg(F.sum("by_all")).first()[0] or 0
    model_df = lookup_join(
        model_df, label_counts_df.selectExpr("label", "by_all AS label_rows"), ["label"]
    )

    hot_keys = HotKeys(features_df, ["feature", "product_id"])
    item_features_df = _with_product_label_counts(features_df, labelled_df, hot_keys)
    # Repartition by item now to avoid shuffling one row per item and label during scoring.
    item_features_df = item_features_df.repartition(
        get_shuffle_partitions(features_df.sparkSession), *_ITEM_KEYS
    )

    def subtract_own_count(total_col: str, own_counts_col: str) -> Column:
        return col(total_col) - zeroifnull(try_element_at(own_counts_col, "label"))

    other_rows = total_rows - zeroifnull("own_rows")
    return (
        lookup_join(item_features_df, model_df, ["feature"], hot_keys=hot_keys)
        .withColumn("seen", subtract_own_count("by_all", "by_self"))
        .withColumn(
            "prior",
            try_divide(subtract_own_count("label_rows", "own_labels"), other_rows),
        )
        .filter(col("seen") > 0)
    )


def _predict_labels(counts_df: DataFrame) -> DataFrame:
    """Predict each item's most likely label from its leave-one-out counts."""
    count, prior = col("seen"), col("prior")
    is_bias = col("feature") == _BIAS_FEATURE
    log_term = when(is_bias, log(prior)).otherwise(log1p(count / (SMOOTHING * prior)))
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    scores_df = (
        counts_df.withColumn("term", floor(log_term * _SCORE_SCALE))
        .groupBy(*_ITEM_KEYS, "label")
        .agg(F.sum("term").alias("score"))
    )
    best_label = F.min(struct(-col("score"), "label"))["label"]
    return scores_df.groupBy(*_ITEM_KEYS).agg(best_label.alias("predicted_category"))


def fill_categories(products: DataFrame) -> DataFrame:
    """Add `predicted_category` and `filled_category`, which imputes missing categories with it.

    Rows with a null id are treated as one product, since any two of them could be the same product.
    """
    items_df = products.withColumn("_description", xxhash64("name", "price"))
    features_df = checkpoint(
        items_df.select(*_ITEM_KEYS, "category", explode(_features()).alias("feature"))
        .groupBy(*_ITEM_KEYS, "feature", col("category").alias("label"))
        .count()
    )
    filled_category = coalesce(
        empty_as_null(col("category")), col("predicted_category")
    )
    return lookup_join(
        items_df,
        _predict_labels(_leave_one_out_counts(features_df)),
        _ITEM_KEYS,
        "left",
    ).select(
        *products.columns,
        "predicted_category",
        filled_category.alias("filled_category"),
    )
