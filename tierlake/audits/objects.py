"""Reports from an object store inventory with `object_key`, `size_bytes` and `modified_at`.

A large lake has too many objects to list folder by folder, so these reports use the inventory
exported by the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from tierlake.functions.money import total
from tierlake.functions.paths import (
    file_name,
    extract_partition_date,
    extract_table_path,
    is_data_file,
    is_partition_folder,
    parent_folder,
)
from tierlake.schemas import GOLD_SALES, INGEST_DATE, ORDERS, SILVER_SALES, Table

SMALL_FILE_BYTES = 1024 * 1024


def _folders(
    inventory_df: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Aggregate the inventory by folder, so that callers parse each folder path only once."""
    key = col("object_key")
    size = col("size_bytes")
    data_size = when(is_data_file(file_name(key)), size)
    return inventory_df.groupBy(parent_folder(key).alias("folder")).agg(
        count("*").alias("objects"),
        total(size).alias("total_bytes"),
        count(data_size).alias("data_files"),
        count_if(data_size < small_file_bytes).alias("small_files"),
        count_if(data_size == 0).alias("empty_files"),
        F.max(data_size).alias("largest_bytes"),
        total(data_size).alias("data_bytes"),
        F.max("modified_at").alias("modified_at"),
    )


def storage_report(
    inventory_df: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return file counts and sizes per folder. `ingest_date` is null for non-partition folders."""
    folder = col("folder")
    return _folders(inventory_df, small_file_bytes).select(
        folder,
        when(is_partition_folder(folder), extract_partition_date(folder)).alias(
            INGEST_DATE
        ),
        "objects",
        "total_bytes",
        "data_files",
        "small_files",
        "empty_files",
        "largest_bytes",
    )


def get_latest_partitions(inventory_df: DataFrame) -> DataFrame:
    """Return each table's latest partition date with its data file count and size.

    Partitions that contain only a marker file are included.
    """
    folder, date = col("folder"), col("date")
    metric_columns = ("data_files", "data_bytes")
    per_date_df = (
        _folders(inventory_df)
        .groupBy(
            extract_table_path(folder).alias("table_path"),
            extract_partition_date(folder).alias("date"),
        )
        .agg(
            *(
                total(when(is_partition_folder(folder), col(name))).alias(name)
                for name in metric_columns
            )
        )
    )
    return (
        per_date_df.groupBy("table_path")
        .agg(
            F.max(date).alias("latest_date"),
            count(date).alias("dates"),
            *(max_by(name, date).alias(name) for name in metric_columns),
        )
        .filter(col("dates") > 0)
    )


def get_load_status(inventory_df: DataFrame) -> DataFrame:
    """Report whether each Raw load's Silver and Gold partitions are missing, stale or current."""
    key, folder = col("object_key"), col("folder")

    def last_modified_at(table: Table) -> Column:
        is_table_partition = is_partition_folder(folder) & folder.startswith(
            f"{table.path}/{table.folder_key}="
        )
        return F.max(when(is_table_partition, col("modified_at")))

    raw_at = col("raw_at")
    silver_at = col("silver_at")
    gold_at = col("gold_at")
    status = (
        when(silver_at.isNull(), "silver_missing")
        .when(silver_at < raw_at, "silver_stale")
        .when(gold_at.isNull(), "gold_missing")
        .when(gold_at < silver_at, "gold_stale")
        .otherwise("done")
    )
    prefix_filter = (
        key.startswith(ORDERS.path)
        | key.startswith(SILVER_SALES.path)
        | key.startswith(GOLD_SALES.path)
    )
    return (
        _folders(inventory_df.filter(prefix_filter))
        .groupBy(extract_partition_date(folder).alias(INGEST_DATE))
        .agg(
            last_modified_at(ORDERS).alias("raw_at"),
            last_modified_at(SILVER_SALES).alias("silver_at"),
            last_modified_at(GOLD_SALES).alias("gold_at"),
        )
        .filter(raw_at.isNotNull())
        .withColumn("status", status)
    )
