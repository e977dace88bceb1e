"""Audits of key constraints that Raw does not enforce: missing, duplicate and unused IDs.

Orders are aggregated by ID before joining to avoid skew from hot keys, such as a customer with
a third of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from tierlake.functions.dates import calendar_date
from tierlake.operators.dimensions import Dimension
from tierlake.operators.joins import NO_HOT_KEYS, lookup_join, null_safe_join
from tierlake.schemas import INGEST_DATE, ORDERS

RANKING_LIMIT = 100


def missing_ids(
    orders: DataFrame, dimension: Dimension, top: int = RANKING_LIMIT
) -> DataFrame:
    """Rank missing dimension IDs by rejected order count, flagging those in the latest snapshot."""
    key = dimension.key
    load_date = col(INGEST_DATE).cast("date")
    per_load_df = orders.groupBy(key, INGEST_DATE).count()
    order_by = [desc("order_rows"), asc_nulls_first(key)]
    missing_df = (
        dimension.mark(per_load_df, "listed", NO_HOT_KEYS)
        .filter(~col("listed"))
        .groupBy(key)
        .agg(
            F.sum("count").alias("order_rows"),
            F.min(load_date).cast("string").alias("first_load"),
            F.max(load_date).cast("string").alias("last_load"),
        )
    )
    ranked_df = (
        dimension.newest()
        .mark(missing_df, "listed_now", NO_HOT_KEYS)
        .orderBy(*order_by)
        .limit(top)
    )
    return ranked_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"),
        col(key).alias("missing_id"),
        "order_rows",
        "first_load",
        "last_load",
        "listed_now",
    )


def repeated_ids(orders: DataFrame, dimension: Dimension) -> DataFrame:
    """Find IDs duplicated within a snapshot and count the orders each one fans out in Silver."""
    keys = [dimension.key, INGEST_DATE]
    duplicates_df = (
        dimension.rows.groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*dimension.attributes)).alias("versions"),
        )
        .filter(col("row_count") > 1)
    )
    snapshot_date = calendar_date(dimension.snapshot_in_force(), dimension.dates)
    order_counts_df = orders.groupBy(
        dimension.key, snapshot_date.alias(INGEST_DATE)
    ).count()
    return null_safe_join(duplicates_df, order_counts_df, keys, "left").select(
        col(INGEST_DATE).alias("snapshot_date"),
        col(dimension.key).alias("id"),
        "row_count",
        "versions",
        coalesce("count", lit(0)).alias("orders_affected"),
    )


def unused_ids(orders: DataFrame, dimension: Dimension) -> DataFrame:
    """Find IDs in the latest snapshot that are not referenced by an order in any load."""
    key = dimension.key
    snapshot_date = col(INGEST_DATE).cast("date")
    current_df = (
        dimension.rows.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            F.min(snapshot_date).cast("string").alias("first_listed"),
            count_distinct(snapshot_date).alias("snapshots"),
            bool_or(col(INGEST_DATE).isin(dimension.dates[-1:])).alias("current"),
        )
        .filter("current")
    )
    unused_df = current_df.join(orders.select(key).distinct(), key, "left_anti")
    return unused_df.select(col(key).alias("id"), "first_listed", "snapshots")


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find duplicate order IDs and classify each in the `kind` column.

    Duplicates are rare, so they are identified from the ID column first and only their rows go
    through the three distinct counts.
    """
    orders_with_id_df = orders.filter(isnotnull("order_id"))
    duplicate_ids_df = (
        orders_with_id_df.groupBy("order_id")
        .count()
        .filter(col("count") > 1)
        .select("order_id")
    )
    version = struct(*(name for name in ORDERS.columns if name != "order_id"))
    load_date = col(INGEST_DATE).cast("date")
    load_count = count_distinct(load_date)
    version_count = count_distinct(version)
    duplicate_kind = (
        when(count_distinct(load_date, version) > load_count, "conflict")
        .when(version_count > 1, "changed")
        .when(load_count > 1, "resent")
        .otherwise("copy")
    )
    return (
        lookup_join(orders_with_id_df, duplicate_ids_df, ["order_id"], "left_semi")
        .groupBy("order_id")
        .agg(
            count("*").alias("row_count"),
            load_count.alias("loads"),
            version_count.alias("versions"),
            F.min(load_date).cast("string").alias("first_load"),
            F.max(load_date).cast("string").alias("last_load"),
            duplicate_kind.alias("kind"),
        )
    )
