"""Silver to Gold: aggregate sales by state and category, per load and cumulatively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType

from tierlake.analytics.estimates import build_buyer_sketches
from tierlake.analytics.trends import aggregate_by_month
from tierlake.operators.measures import (
    GOLD_KEYS,
    TOTALS_SCHEMA,
    gold_measures,
    gold_sort_order,
    gold_totals,
    measure_columns,
    rollup_total_aggs,
)
from tierlake.schemas import GOLD_SALES, INGEST_DATE, SILVER_SALES, Table, build_schema
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import get_latest_date
from tierlake.sources.staging import apply_pending_changes
from tierlake.sources.versioned import VersionedTable

_KEY_FIELDS = [GOLD_SALES.schema[key] for key in GOLD_KEYS]

LOAD_TOTALS = Table(
    name="gold_load_totals",
    path="gold/load_totals",
    format="parquet",
    schema=build_schema(*_KEY_FIELDS, *TOTALS_SCHEMA),
)

BUYER_SKETCHES = Table(
    name="gold_buyer_sketches",
    path="gold/buyer_sketches",
    format="parquet",
    schema=build_schema(*_KEY_FIELDS, sales_rows=LongType(), buyer_sketch=BinaryType()),
)


def write_gold(lake: DataLake, dates: Sequence[str]) -> None:
    """Overwrite the Gold partitions for `dates` from Silver, with one sorted file per partition.

    One file is enough: a partition has one row per state and category regardless of sales volume.
    """
    apply_pending_changes(lake)
    gold_df = gold_measures(lake.read(SILVER_SALES, dates), INGEST_DATE)
    sorted_df = gold_df.repartition(INGEST_DATE).sortWithinPartitions(
        INGEST_DATE, *gold_sort_order()
    )
    lake.replace(GOLD_SALES, sorted_df, dates)


def silver_to_gold(lake: DataLake) -> DataFrame:
    """Aggregate the latest Silver partition, even if empty, and return the stored Gold rows."""
    apply_pending_changes(lake)
    dates = [get_latest_date(lake, SILVER_SALES)]
    write_gold(lake, dates)
    return lake.read(GOLD_SALES, dates)


def merge_cumulative_gold(
    lake: DataLake, sales: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Merge the sales for `dates` into the cumulative Gold table and return the table.

    Exact per-load totals are partitioned by date. A redelivered load overwrites its partition,
    removing its previous contribution without reading any other load's sales. The table is then
    rebuilt from these small totals, so groups with no sales drop out and the merge is idempotent.
    """
    lake.replace(
        LOAD_TOTALS, gold_totals(sales, INGEST_DATE).repartition(INGEST_DATE), dates
    )
    totals_df = lake.read(LOAD_TOTALS).groupBy(*GOLD_KEYS).agg(*rollup_total_aggs())
    table = VersionedTable(
        lake.spark, f"{lake.root}/gold/cumulative_sales", GOLD_SALES.schema
    )
    table.write(totals_df.select(*GOLD_KEYS, *measure_columns()))
    return table.read()


def write_monthly_gold(lake: DataLake, sales: DataFrame) -> DataFrame:
    """Rebuild and return the Gold table by order month, using the sales from all loads."""
    schema = build_schema(*build_schema(order_month=StringType()), *GOLD_SALES.schema)
    table = VersionedTable(lake.spark, f"{lake.root}/gold/monthly_sales", schema)
    table.write(aggregate_by_month(sales))
    return table.read()


def write_buyer_sketches(
    lake: DataLake, sales: DataFrame, dates: Sequence[str]
) -> None:
    """Write the buyer sketches for `dates`, which can later be merged across any set of loads."""
    lake.replace(
        BUYER_SKETCHES, build_buyer_sketches(sales).repartition(INGEST_DATE), dates
    )
