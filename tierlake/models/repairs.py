"""Suggest the intended customer or product id for quarantined orders.

Suggestions are meant for manual review, so each has an evidence level. From strongest to weakest:

- `listed_now`: the id was correct and now exists in the latest snapshot.
- `similar_id_and_history`: the candidate is one typo away and has been ordered together with the
  order's other id before.
- `similar_id`: the candidate is the only id in the dimension that is one typo away.
- `history`: the candidate is the id most often ordered together with the order's other id.
- `none`: there is no candidate, or no clear winner among those with the strongest evidence.

A clear winner has more than twice the shared orders of all other candidates (`rivals`) combined.
"""

from __future__ import annotations

import string
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    explode,
    get,
    isnotnull,
    left,
    length,
    lit,
    sequence,
    substr,
    when,
)

from tierlake.operators.dimensions import Dimension
from tierlake.operators.joins import NO_HOT_KEYS, HotKeys, lookup_join
from tierlake.operators.quality import UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT, Rule
from tierlake.operators.stacking import union_with_label
from tierlake.operators.versions import deduplicate_by_precedence
from tierlake.schemas import REJECTION_REASONS
from tierlake.session import checkpoint, run_concurrently, get_shuffle_partitions

_KEYS = ("customer_id", "product_id")
_EVIDENCE_LEVELS = [
    "none",
    "history",
    "similar_id",
    "similar_id_and_history",
    "listed_now",
]

# Minimum number of shared orders for a suggestion based on order history alone.
_MIN_SHARED_ORDERS = 3


def generate_typo_variants(ids: DataFrame, key: str) -> DataFrame:
    """Return a `variant` row for each id and each one-digit substitution, deletion, insertion or swap.

    There are about twenty variants per digit, so candidates can be found with an equi-join instead
    of a cross join of unknown and known ids. The result may contain duplicates.
    """
    id_str = col(key).cast("string")
    position = col("_place")
    first = col("_first")
    second = col("_second")
    suffix = col("_rest")
    splits = ids.withColumn("_place", explode(sequence(lit(0), length(id_str)))).select(
        key,
        left(id_str, position).alias("_head"),
        substr(id_str, position + 1, lit(1)).alias("_first"),
        substr(id_str, position + 2, lit(1)).alias("_second"),
        substr(id_str, position + 3).alias("_rest"),
    )
    substitutions = [concat(lit(digit), second) for digit in string.digits]
    insertions = [concat(lit(digit), first, second) for digit in string.digits]
    edits = splits.withColumn(
        "_edit",
        explode(array(second, concat(second, first), *substitutions, *insertions)),
    )
    variant = concat("_head", "_edit", suffix).try_cast("bigint")
    return edits.select(key, variant.alias("variant")).dropna()


def _find_typo_candidates(orphans: DataFrame, latest_dim: Dimension) -> DataFrame:
    key = latest_dim.key
    # Fix the partition count, or the few ids would be coalesced into one task before the explode.
    ids = (
        orphans.select(key)
        .distinct()
        .repartition(get_shuffle_partitions(orphans.sparkSession))
    )
    variants = generate_typo_variants(ids, key).toDF("typed", key)
    matched = latest_dim.mark(variants, "listed", NO_HOT_KEYS).filter("listed")
    return matched.select("typed", key).distinct().toDF(key, "suggested_id")


def _select_top_candidates(candidates: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return each group's candidate with the most shared orders, adding `rivals` and `is_clear`."""
    shared_orders = col("shared_orders")
    rivals = col("rivals")
    aggs = (count("*") - 1).alias("rivals"), F.sum(shared_orders).alias("all_shared")
    best = deduplicate_by_precedence(
        candidates, group_keys, ["shared_orders", "suggested_id"], *aggs
    )
    is_clear = (rivals == 0) | (shared_orders > 2 * (col("all_shared") - shared_orders))
    return best.withColumn("is_clear", is_clear).drop("all_shared")


def _build_suggestions(
    orphans: DataFrame, history: DataFrame, latest_dim: Dimension, hot_keys: HotKeys
) -> DataFrame:
    """Find typo and order-history candidates for each orphaned order and keep the strongest."""
    key = latest_dim.key
    (other_key,) = (name for name in _KEYS if name != key)
    pair_counts = history.withColumnRenamed(key, "suggested_id")
    orphan_keys = orphans.select(key, other_key).distinct()
    similar_ids = _find_typo_candidates(orphans, latest_dim)
    strength = (
        when(col("suggested_id") == col(key), _EVIDENCE_LEVELS.index("listed_now"))
        .when(
            isnotnull("shared_orders"), _EVIDENCE_LEVELS.index("similar_id_and_history")
        )
        .otherwise(_EVIDENCE_LEVELS.index("similar_id"))
    )
    typo_candidates = (
        lookup_join(orphan_keys, similar_ids, [key], hot_keys=hot_keys)
        .join(pair_counts, ["suggested_id", other_key], "left")
        .withColumn("strength", strength)
    )

    active_pairs = latest_dim.mark(history, "listed").filter("listed")
    top_pairs = _select_top_candidates(
        active_pairs.withColumnRenamed(key, "suggested_id"), [other_key]
    )
    frequent_pairs = top_pairs.filter(col("shared_orders") >= _MIN_SHARED_ORDERS)
    history_candidates = lookup_join(
        orphan_keys, frequent_pairs, [other_key], hot_keys=hot_keys
    ).withColumn("strength", lit(_EVIDENCE_LEVELS.index("history")))

    best = deduplicate_by_precedence(
        _select_top_candidates(
            typo_candidates, [key, other_key, "strength"]
        ).unionByName(history_candidates),
        [key, other_key],
        ["strength", "suggested_id", "shared_orders", "rivals", "is_clear"],
    )
    masked_cols = ("strength", "suggested_id", "shared_orders")
    best = best.withColumns(
        {name: when(col("is_clear"), col(name)) for name in masked_cols}
    )
    return (
        lookup_join(orphans, best, [key, other_key], "left", hot_keys=hot_keys)
        .fillna({"strength": 0, "shared_orders": 0, "rivals": 0})
        .select(
            *orphans.columns,
            "suggested_id",
            get(lit(_EVIDENCE_LEVELS), col("strength")).alias("evidence"),
            "shared_orders",
            "rivals",
        )
    )


def suggest_repairs(
    rejected_df: DataFrame,
    valid_df: DataFrame,
    customers: Dimension,
    products: Dimension,
) -> DataFrame:
    """Return one row per rejected order and `dimension` missing its id, with a suggested id.

    `shared_orders` counts the orders in `valid_df` that have both the suggested id and the
    rejected order's other id.
    """
    spark = rejected_df.sparkSession
    pair_counts = (
        valid_df.dropna(subset=_KEYS)
        .groupBy(*_KEYS)
        .agg(count("*").alias("shared_orders"))
    )
    rejected_df, history = checkpoint(rejected_df), checkpoint(pair_counts)
    hot_keys = HotKeys(rejected_df, _KEYS)

    def suggest_for_dimension(
        dimension: Dimension, rule: Rule
    ) -> tuple[str, DataFrame]:
        orphans = rejected_df.filter(
            array_contains(REJECTION_REASONS, rule.label)
        ).drop(REJECTION_REASONS)
        return dimension.name, _build_suggestions(
            orphans, history, dimension.newest(), hot_keys
        )

    results = run_concurrently(
        spark,
        partial(suggest_for_dimension, customers, UNKNOWN_CUSTOMER),
        partial(suggest_for_dimension, products, UNKNOWN_PRODUCT),
    )
    return union_with_label("dimension", dict(results))
