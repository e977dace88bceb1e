"""Shared helpers for preparing query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.quality import Validation
from tierlake.plans.ingest import ingest
from tierlake.schemas import ORDERS, RAW_TABLES, Table
from tierlake.session import make_scratch_path
from tierlake.sources.extract import Extract
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import get_point_in_time_dimensions

# Dimension attributes required by the Gold measures.
GOLD_ATTRIBUTES = ("state", "category", "price")


def create_scratch_lake(spark: SparkSession) -> DataLake:
    return DataLake(spark, make_scratch_path(spark, "lake"))


def read_raw_tables(extract: Extract, *tables: Table) -> dict[Table, DataFrame]:
    return {table: extract.table(table.name) for table in tables or RAW_TABLES}


def create_lake_with_raw(
    spark: SparkSession, data_dir: str, *tables: Table
) -> DataLake:
    """Create a scratch lake and ingest every partition of `tables` (default: all Raw tables)."""
    lake = create_scratch_lake(spark)
    ingest(lake, read_raw_tables(Extract(spark, data_dir), *tables))
    return lake


def validate_all_loads(
    spark: SparkSession, data_dir: str, *attributes: str
) -> Validation:
    """Build a validation of all orders against the dimension snapshots as of each ingest date."""
    extract = Extract(spark, data_dir)
    dimensions = get_point_in_time_dimensions(extract, attributes=attributes)
    return Validation(extract.table(ORDERS.name), dimensions)


def read_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted sales for all loads, omitting names and cities, which no report uses."""
    return validate_all_loads(spark, data_dir, *GOLD_ATTRIBUTES).weighted_sales()
