"""Current-state tables with one row per order or customer, upserted from loads and snapshots.

A merge keeps the greatest row per key, comparing by ingest date first. The result does not depend
on how rows are batched, so merges are idempotent and loads can be applied in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import BooleanType, IntegerType, StringType

from tierlake.operators.loads import rebalance_by_date, list_ingest_dates
from tierlake.operators.versions import (
    CUSTOMER_PRECEDENCE,
    ORDER_PRECEDENCE,
    deduplicate_by_precedence,
    merge_latest_rows,
    get_latest_rows,
    build_scd2_history,
)
from tierlake.schemas import CUSTOMERS, ORDERS, Table, build_schema
from tierlake.session import run_concurrently, get_scaled_sort_conf, temporary_settings
from tierlake.sources.keyed import KeyedTable
from tierlake.sources.lake import DataLake
from tierlake.sources.versioned import NO_VERSION, BucketedTable, VersionedTable

ORDERS_WITHOUT_ID = Table(
    name="orders_without_id",
    path="quarantine/orders_without_id",
    format="parquet",
    schema=ORDERS.schema,
)


def _get_latest_orders(versions: DataFrame) -> DataFrame:
    first_load = F.min("first_load").alias("first_load")
    latest_df = deduplicate_by_precedence(
        versions, ["order_id"], ["last_load", *ORDER_PRECEDENCE], first_load
    )
    return latest_df.select(versions.columns)


def current_orders_table(lake: DataLake) -> KeyedTable:
    schema = build_schema(
        *ORDERS.schema, first_load=StringType(), last_load=StringType()
    )
    path = f"{lake.root}/processed/current_orders"
    return KeyedTable(lake.spark, path, schema, "order_id", _get_latest_orders)


def current_customers_table(lake: DataLake) -> BucketedTable:
    schema = build_schema(
        *CUSTOMERS.schema,
        first_listed=StringType(),
        last_listed=StringType(),
        active=BooleanType(),
    )
    path = f"{lake.root}/processed/current_customers"
    return BucketedTable(lake.spark, path, schema, "customer_id")


def customer_history_table(lake: DataLake) -> VersionedTable:
    key_field, *attribute_fields = CUSTOMERS.schema
    key_schema = build_schema(key_field, version=IntegerType())
    schema = build_schema(
        *key_schema, *attribute_fields, valid_from=StringType(), valid_to=StringType()
    )
    return VersionedTable(lake.spark, f"{lake.root}/processed/customer_history", schema)


def merge_orders(lake: DataLake, loads: DataFrame) -> DataFrame:
    """Upsert `loads` into the current orders table and return its contents.

    The cost scales with the size of the loads, not of the history. Rows with a null ID cannot be
    matched, so they are quarantined by ingest date in `ORDERS_WITHOUT_ID`.
    """
    table = current_orders_table(lake)
    has_id = isnotnull("order_id")
    with_id_df = loads.filter(has_id)
    without_id_df = loads.filter(~has_id)
    incoming_df = get_latest_rows(
        with_id_df, "order_id", ORDER_PRECEDENCE, "first_load", "last_load"
    )
    dates = list_ingest_dates(loads)
    settings = get_scaled_sort_conf(lake.spark, loads.count() + table.stored_rows)
    with temporary_settings(lake.spark, settings):
        run_concurrently(
            lake.spark,
            lambda: table.add(incoming_df),
            lambda: lake.replace(
                ORDERS_WITHOUT_ID, rebalance_by_date(without_id_df), dates
            ),
        )
    return table.read()


def merge_customers(lake: DataLake, snapshots: DataFrame) -> DataFrame:
    """Upsert full snapshots and return the table. Customers missing from the latest become inactive.

    A full snapshot affects every row, so the table is rewritten, but only `snapshots` is shuffled.
    """
    table = current_customers_table(lake)
    latest_stored_date = table.read().agg(F.max("last_listed")).first()[0]
    latest_date = max([latest_stored_date or "", *list_ingest_dates(snapshots)])
    merge_args = (table.key, CUSTOMER_PRECEDENCE, "first_listed", "last_listed")
    merged_df = table.aligned(
        get_latest_rows(snapshots.filter(isnotnull(table.key)), *merge_args)
    )
    if table.version != NO_VERSION:
        merged_df = merge_latest_rows(table.read(), merged_df, *merge_args)
    table.write(merged_df.withColumn("active", col("last_listed") == latest_date))
    return table.read()


def write_customer_history(lake: DataLake, snapshots: DataFrame) -> DataFrame:
    """Rebuild the SCD Type 2 customer history table and return its contents."""
    table = customer_history_table(lake)
    dates = list_ingest_dates(snapshots)
    table.write(
        build_scd2_history(snapshots, "customer_id", CUSTOMER_PRECEDENCE, dates)
    )
    return table.read()
