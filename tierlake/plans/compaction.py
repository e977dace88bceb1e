"""Compaction of the small files that streaming writes and replays create in Silver."""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index
from pyspark.sql.types import LongType, StringType

from tierlake.functions.money import from_cents, line_total_cents, total
from tierlake.functions.paths import extract_partition_value
from tierlake.operators.loads import UNSORTED_WRITE_CONF
from tierlake.schemas import INGEST_DATE, SILVER_SALES, build_schema
from tierlake.session import no_rows, temporary_settings
from tierlake.sources.lake import DataLake
from tierlake.sources.staging import apply_pending_changes, staged_change

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _file_sizes(lake: DataLake) -> DataFrame:
    """Return the number of `files` and total `bytes` per Silver date, using only the file listing."""
    partition_dirs = [
        lake.folder(SILVER_SALES, date) for date in lake.dates(SILVER_SALES)
    ]
    if partition_dirs:
        files_df = lake.spark.read.format("binaryFile").load(partition_dirs)
    else:
        files_df = no_rows(
            lake.spark, build_schema(path=StringType(), length=LongType())
        )
    date = extract_partition_value(
        substring_index("path", "/", -2), SILVER_SALES.folder_key
    )
    return files_df.groupBy(date.alias(INGEST_DATE)).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _partition_by_file_counts(
    file_counts: dict[str, int], rows: DataFrame
) -> DataFrame:
    """Coalesce each date to one partition per output file, without a shuffle."""
    date_dfs = (
        rows.filter(col(INGEST_DATE) == date).coalesce(n)
        for date, n in file_counts.items()
    )
    return reduce(DataFrame.union, date_dfs)


def _merge(lake: DataLake, file_counts: dict[str, int], target_bytes: int) -> None:
    settings = UNSORTED_WRITE_CONF | {
        # Read each file below the target size as one input partition, regardless of cluster size.
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.openCostInBytes": str(target_bytes),
        # Otherwise, all single-file dates would be written by the same task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    partition_fn = partial(_partition_by_file_counts, file_counts)
    with temporary_settings(lake.spark, settings):
        with staged_change(lake, "compaction", partition_fn) as change:
            change.replace(
                SILVER_SALES,
                partition_fn(lake.read(SILVER_SALES, file_counts)),
                file_counts,
            )


def _plan_compaction(file_stats: pa.Table, target_bytes: int) -> dict[str, int]:
    """Return the target file count for each date that has at least twice that many files."""
    file_counts = {}
    for partition in file_stats.to_pylist():
        target_files = -(-partition["bytes"] // target_bytes)
        if 2 * target_files <= partition["files"]:
            file_counts[partition[INGEST_DATE]] = target_files
    return file_counts


def compact_silver(lake: DataLake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact Silver partitions with at least twice their target file count, and report on all dates.

    Compacted files may compress well enough to qualify again. They are recompacted in the same run,
    so a second call writes nothing. Rows are staged before their partition is replaced, so an
    interruption loses no data: the next job recovers them, and the next compaction finishes the work.
    """
    apply_pending_changes(lake)
    initial_stats = current_stats = _file_sizes(lake).toArrow()
    while file_counts := _plan_compaction(current_stats, target_bytes):
        _merge(lake, file_counts, target_bytes)
        previous_stats = current_stats
        current_stats = _file_sizes(lake).toArrow()
        if pc.sum(current_stats["files"]) == pc.sum(previous_stats["files"]):
            break

    report_df = (
        lake.read(SILVER_SALES)
        .groupBy(INGEST_DATE)
        .agg(
            count("*").alias("row_count"),
            from_cents(total(line_total_cents())).alias("total_sales"),
        )
    )
    for suffix, file_stats in {"before": initial_stats, "after": current_stats}.items():
        stats_df = lake.spark.createDataFrame(file_stats)
        file_counts_df = stats_df.select(
            INGEST_DATE, col("files").alias(f"files_{suffix}")
        )
        report_df = report_df.join(file_counts_df, INGEST_DATE)
    return report_df
