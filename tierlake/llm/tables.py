"""Helpers for reading input tables, keying documents and materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tierlake.operators.joins import lookup_join
from tierlake.session import get_shared_dir, temporary_settings, generate_unique_name
from tierlake.sources.filesystem import HadoopFileSystem

# Document join key. The text hash distinguishes rows with duplicate or null ids.
KEY_COLUMNS = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id long, text_hash long"

# Delete shuffle files as soon as their table is written, and process text in small batches.
LOW_FOOTPRINT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def _key() -> list[Column]:
    return [doc_id(), xxhash64(text_or_empty()).alias("text_hash")]


def select_key_and_text(docs_df: DataFrame) -> DataFrame:
    """Select the `KEY_COLUMNS` and `text`, replacing null text with an empty string."""
    return docs_df.select(*_key(), text_or_empty())


def nest_rows_with_key(docs_df: DataFrame) -> DataFrame:
    """Select the `KEY_COLUMNS` and nest all input columns in a `row` struct to avoid collisions."""
    return docs_df.select(*_key(), struct("*").alias("row"))


def filter_by_keys(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join on `KEY_COLUMNS`, preserving the columns of `docs_df`."""
    return lookup_join(
        nest_rows_with_key(docs_df), keys_df.select(KEY_COLUMNS), KEY_COLUMNS, how
    ).select("row.*")


def apply_keep_flags(docs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter `docs_df` by the `kept` flag in `flags_df`, joined on `KEY_COLUMNS`.

    Rows without a flag are kept.
    """
    kept = col("kept")
    key_flags_df = flags_df.groupBy(KEY_COLUMNS).agg(
        F.max(kept).alias("stays"), F.max(~kept).alias("goes")
    )
    retained_df = filter_by_keys(docs_df, key_flags_df.filter("goes"), "left_anti")
    # A join cannot distinguish a kept row from dropped duplicates with the same key.
    ambiguous_keys_df = key_flags_df.filter("stays AND goes")
    if ambiguous_keys_df.isEmpty():
        return retained_df
    duplicates_df = nest_rows_with_key(
        filter_by_keys(docs_df, ambiguous_keys_df, "left_semi")
    )
    return retained_df.union(duplicates_df.dropDuplicates(KEY_COLUMNS).select("row.*"))


class Workspace:
    """A shared directory for intermediate tables that truncate lineage and survive executor loss."""

    def __init__(self, directory: str):
        self._folder = directory

    def store(self, df: DataFrame, name_prefix: str) -> DataFrame:
        """Write `df` to Parquet and return a DataFrame that reads it back."""
        spark = df.sparkSession
        path = f"{self._folder}/{generate_unique_name(name_prefix)}"
        with temporary_settings(spark, LOW_FOOTPRINT_WRITE_CONF):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, name_prefix: str) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted when the block exits successfully."""
    shared_dir = get_shared_dir(spark)
    with HadoopFileSystem(spark, shared_dir).working_folder(
        shared_dir, name_prefix
    ) as directory:
        yield Workspace(directory)


def materialize(df: DataFrame, name_prefix: str) -> DataFrame:
    """Write `df` to the shared directory so lazy results can read it after the job returns."""
    return Workspace(get_shared_dir(df.sparkSession)).store(df, name_prefix)
