"""Helpers for loads, the batches of rows that share one `ingest_date`."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from tierlake.functions.dates import checked_date, today
from tierlake.functions.text import empty_as_null
from tierlake.schemas import INGEST_DATE, Table

_MAX_FILES_PER_TASK = 32

# Let each task keep one file open per date partition. Otherwise it sorts its rows by date, which
# spills on rows as wide as Silver's. Set this around concurrent writes, never inside one of them.
UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_FILES_PER_TASK + 1)
}


def list_ingest_dates(df: DataFrame) -> list[str]:
    """Return the distinct ingest dates, oldest first. Collects at most one row per calendar day."""
    return sorted(
        checked_date(row[0]) for row in df.select(INGEST_DATE).distinct().collect()
    )


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by ingest date for well-sized output files. AQE splits oversized partitions."""
    return df.hint("rebalance", INGEST_DATE)


def rebalance_for_write(df: DataFrame, dates: Collection[str]) -> DataFrame:
    """Rebalance when there are many dates, as a shuffle costs less than a file per task and date."""
    return rebalance_by_date(df) if len(dates) > _MAX_FILES_PER_TASK else df


def normalize_empty_strings(df: DataFrame, table: Table) -> DataFrame:
    """Convert empty strings to null to match a read from Raw, where CSV cannot distinguish them."""
    string_cols = [
        field.name for field in table.schema if field.dataType == StringType()
    ]
    return df.withColumns({name: empty_as_null(col(name)) for name in string_cols})


def with_ingest_date(df: DataFrame, date: str | None = None) -> DataFrame:
    """Set the `ingest_date` column to `date`, which defaults to today."""
    return df.withColumn(INGEST_DATE, lit(checked_date(date or today())))
