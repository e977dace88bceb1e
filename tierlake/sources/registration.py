"""Helpers for quoting SQL and registering tables and partitions in the session catalog."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists_at_location(
    spark: SparkSession, table_name: str, location: str
) -> bool:
    """Return whether the table exists in the catalog and points to `location`."""
    if not spark.catalog.tableExists(table_name):
        return False
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    table_location = next(
        (row.data_type for row in details if row.col_name == "Location"), ""
    )
    return location in (table_location, unquote(table_location))


def add_partitions(
    spark: SparkSession, table_name: str, partition_column: str, dates: Iterable[str]
) -> None:
    """Register date partitions and refresh the table's cached file listing.

    Partitions are added explicitly because `MSCK REPAIR TABLE` would also register invalid ones
    such as `ingest_date=latest`.
    """
    partition_specs = " ".join(
        f"PARTITION ({quote_identifier(partition_column)} = '{date}')" for date in dates
    )
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
    spark.catalog.refreshTable(table_name)
