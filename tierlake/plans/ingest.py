"""Ingest tables into the Raw layer without validation or transformation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from tierlake.functions.dates import today
from tierlake.operators import synthetic
from tierlake.operators.loads import (
    UNSORTED_WRITE_CONF,
    rebalance_for_write,
    list_ingest_dates,
    with_ingest_date,
)
from tierlake.operators.stacking import union_with_label
from tierlake.schemas import CUSTOMERS, INGEST_DATE, ORDERS, PRODUCTS, RAW_TABLES, Table
from tierlake.session import run_concurrently, temporary_settings
from tierlake.sources.lake import DataLake


def land(lake: DataLake, table: Table, rows: DataFrame) -> list[str]:
    """Overwrite the `ingest_date` partitions present in `rows` and return their dates."""
    dates = list_ingest_dates(rows)
    lake.replace(table, rebalance_for_write(rows, dates), dates)
    return dates


def land_partition(lake: DataLake, table: Table, rows: DataFrame, date: str) -> None:
    """Add `date` to `rows` as the ingest date and overwrite that partition of the table."""
    lake.replace(table, with_ingest_date(rows, date), [date])


def ingest(lake: DataLake, tables: Mapping[Table, DataFrame]) -> None:
    """Ingest multiple tables concurrently."""
    with temporary_settings(lake.spark, UNSORTED_WRITE_CONF):
        run_concurrently(
            lake.spark, *(partial(land, lake, *item) for item in tables.items())
        )


def ingest_generated(
    lake: DataLake,
    customers: int = 100,
    products: int = 50,
    orders: int = 500,
    date: str | None = None,
    quantity_rate: float = synthetic.BAD_QUANTITY_RATE,
    key_rate: float = synthetic.ORPHAN_KEY_RATE,
    seed: int = 0,
) -> DataFrame:
    """Ingest synthetic tables for `date` (default: today) and return injected anomaly counts."""
    spark, date = lake.spark, date or today()
    land_partition(
        lake, CUSTOMERS, synthetic.generate_customers(spark, customers, seed), date
    )
    land_partition(
        lake, PRODUCTS, synthetic.generate_products(spark, products, seed), date
    )
    return ingest_generated_orders(
        lake, orders, customers, products, date, quantity_rate, key_rate, seed
    )


def ingest_generated_orders(
    lake: DataLake,
    orders: int,
    customers: int,
    products: int,
    date: str,
    quantity_rate: float = synthetic.BAD_QUANTITY_RATE,
    key_rate: float = synthetic.ORPHAN_KEY_RATE,
    seed: int = 0,
) -> DataFrame:
    """Ingest synthetic orders with injected anomalies and return the anomaly counts by type."""
    clean_df = synthetic.generate_orders(
        lake.spark, orders, customers, products, date, seed
    )
    dirty_df = synthetic.inject_anomalies(
        clean_df, customers, products, ["order_id"], quantity_rate, key_rate, seed
    )
    land_partition(lake, ORDERS, dirty_df, date)
    return synthetic.count_anomalies(dirty_df)


def raw_inventory(lake: DataLake, tables: Sequence[Table] = RAW_TABLES) -> DataFrame:
    """Return the row count, null ID count and distinct ID count for each Raw partition.

    Distinct counts are exact and use 64-bit bitmaps, so adjacent IDs share one entry in memory.
    """
    ids_by_table = {
        table.path.rpartition("/")[2]: lake.read(table).select(
            INGEST_DATE, col(table.columns[0]).alias("id")
        )
        for table in tables
    }
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("id", lit(64)).cast("int")
    )
    return (
        union_with_label("table_name", ids_by_table)
        .groupBy("table_name", INGEST_DATE, shiftright("id", 6))
        .agg(
            count("*").alias("rows"),
            count_if(isnull("id")).alias("nulls"),
            bit_or(bitmask).alias("word"),
        )
        .groupBy("table_name", INGEST_DATE)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_ids"),
            F.sum(zeroifnull(bit_count("word"))).alias("distinct_ids"),
        )
    )
