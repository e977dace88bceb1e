"""Deduplication and change tracking for keys that repeat within or across ingest dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from tierlake.functions.dates import calendar_date, calendar_position
from tierlake.schemas import INGEST_DATE

# Tie-breakers for rows with the same ID and date: keep the greatest by these columns, in order.
ORDER_PRECEDENCE = ("quantity", "customer_id", "product_id", "order_date")
CUSTOMER_PRECEDENCE = ("name", "city", "state")
PRODUCT_PRECEDENCE = ("price", "category", "name")


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest row per key by `precedence` (nulls lowest), plus any `extra_aggs`.

    Uses an aggregation rather than a window to avoid skew: each task partially aggregates its rows
    before the shuffle, so a key with billions of rows costs no more than any other.
    """
    aggregated_df = df.groupBy(*keys).agg(
        F.max(struct(*precedence)).alias("_best"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "_best.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def get_latest_rows(
    df: DataFrame,
    key: str,
    precedence: Sequence[str],
    first_seen_col: str,
    last_seen_col: str,
) -> DataFrame:
    """Return the latest row per key, with the first and last ingest dates the key was seen on."""
    first_seen = F.min(INGEST_DATE).alias(first_seen_col)
    latest_df = deduplicate_by_precedence(
        df, [key], [INGEST_DATE, *precedence], first_seen
    )
    return latest_df.withColumnRenamed(INGEST_DATE, last_seen_col)


def merge_latest_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    precedence: Sequence[str],
    first_seen_col: str,
    last_seen_col: str,
) -> DataFrame:
    """Merge two `get_latest_rows` results, as if it had been run on the union of their inputs."""

    def pack_into_struct(df: DataFrame, side: str) -> DataFrame:
        row_struct = struct(last_seen_col, *precedence).alias(side)
        return df.select(key, row_struct, col(first_seen_col).alias(f"{side}_since"))

    joined_df = pack_into_struct(existing_df, "old").join(
        pack_into_struct(incoming_df, "new"), key, "full"
    )
    return joined_df.withColumn("winner", greatest("old", "new")).select(
        key, "winner.*", least("old_since", "new_since").alias(first_seen_col)
    )


def pair_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    calendar: Sequence[str],
) -> DataFrame:
    """Pair each key's `value_cols` on each calendar date with those on the previous calendar date.

    `df` must have at most one row per key and `ingest_date`. The result covers every date except
    the first and has `old` and `new` structs, which are null where the key is absent on that side.
    """
    position = col("_position")
    exploded_df = df.select(
        *keys,
        calendar_position(col(INGEST_DATE), calendar).alias("_position"),
        struct(*value_cols).alias("_values"),
        explode(lit([0, 1])).alias("_shift"),
    ).withColumn("_position", position + col("_shift"))
    paired_df = (
        exploded_df.filter(position.between(2, len(calendar)))
        .groupBy(*keys, position)
        .agg(
            F.max(when(col("_shift") == 1, col("_values"))).alias("old"),
            F.max(when(col("_shift") == 0, col("_values"))).alias("new"),
        )
    )
    return paired_df.select(
        calendar_date(position, calendar).alias(INGEST_DATE),
        *keys,
        calendar_date(position - 1, calendar).alias("previous_date"),
        "old",
        "new",
    )


def diff_snapshots(
    snapshots: DataFrame, key: str, precedence: Sequence[str], calendar: Sequence[str]
) -> DataFrame:
    """Return the inserts, deletes and updates between consecutive full snapshots."""
    deduplicated_df = deduplicate_by_precedence(
        snapshots.filter(isnotnull(key)), [key, INGEST_DATE], precedence
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    value_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in snapshots.columns
        if name in precedence
        for side in ("old", "new")
    ]
    return (
        pair_with_previous(deduplicated_df, [key], precedence, calendar)
        .filter(~old.eqNullSafe(new))
        .select(INGEST_DATE, key, change_type.alias("change"), *value_cols)
    )


def build_scd2_history(
    snapshots: DataFrame, key: str, precedence: Sequence[str], calendar: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one version per key and run of consecutive, unchanged snapshots.

    `valid_to` is the date of the first snapshot after the run, or null if there is none. Snapshots
    are deduplicated first, so the windows process only one row per key and snapshot.
    """
    deduplicated_df = deduplicate_by_precedence(
        snapshots.filter(isnotnull(key)), [key, INGEST_DATE], precedence
    )
    position = col("_position")
    values = struct(*precedence)
    window = Window.partitionBy(key).orderBy(position)
    is_same_version = lag(position).over(window).eqNullSafe(
        position - 1
    ) & values.eqNullSafe(lag(values).over(window))
    return (
        deduplicated_df.withColumn(
            "_position", calendar_position(col(INGEST_DATE), calendar)
        )
        .withColumn("_starts", ~is_same_version)
        .withColumn("version", count_if("_starts").over(window).cast("int"))
        .groupBy(key, "version", *precedence)
        .agg(
            calendar_date(F.min(position), calendar).alias("valid_from"),
            calendar_date(F.max(position) + 1, calendar).alias("valid_to"),
        )
    )
