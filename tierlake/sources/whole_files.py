"""Read whole text files as DataFrame rows for validating deliveries and archives."""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, substr, when

from tierlake.schemas import ORDERS
from tierlake.sources.csv_files import BOM, in_feed
from tierlake.sources.filesystem import HadoopFileSystem

SPLIT_BYTES = 128 * 1024 * 1024

_MAX_HEADER_BYTES = 64 * 1024

# Matches file and directory names that Spark may skip as marker files or in-progress copies.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_(/|$)")


def read_header_line(fs: HadoopFileSystem, path: str) -> str:
    """Return the first non-empty line of a file, without the byte-order mark."""
    lines = fs.read(path, _MAX_HEADER_BYTES).removeprefix(BOM.encode()).splitlines()
    return next(filter(None, lines), b"").decode(errors="replace")


def _load_file_listing(spark: SparkSession, root: str) -> DataFrame:
    prefix = HadoopFileSystem(spark, root).qualified(root).rstrip("/") + "/"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    return files_df.select(
        substr("path", lit(len(prefix) + 1)).alias("file_path"),
        col("content").cast("string").alias("content"),
        "length",
    )


def _find_skipped_files(
    fs: HadoopFileSystem, root: str, listing_df: DataFrame
) -> DataFrame:
    """Return the empty and hidden files that Spark skips, with null `content` if non-empty."""
    candidates = [
        {"file_path": path, "content": None if size else ""}
        for path, size in fs.walk(root)
        if not size or _HIDDEN_PATH_PATTERN.search(path)
    ]
    schema = pa.schema({"file_path": pa.string(), "content": pa.string()})
    candidates_df = listing_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(candidates, schema)
    )
    return candidates_df.join(listing_df.select("file_path"), "file_path", "left_anti")


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative `file_path` and `content` of each non-empty file under `root`."""
    return _load_file_listing(spark, root).drop("length")


def read_delivered_files(
    spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read files like `read_whole_files`, splitting order files over `split_bytes` across tasks.

    Split files have no size limit. Each line becomes a row containing the header and that line, so
    rejected lines are all reported as line 1. Repeated headers are skipped.

    Empty and hidden files also get a row, so every delivered file is accounted for. Hidden files
    (with a file or directory name starting with a dot or underscore) may be partially written and
    are not opened.
    """
    listing_df = _load_file_listing(spark, root)
    fs = HadoopFileSystem(spark, root)
    # Spark only avoids opening a file when the pushed-down filter is on `length` alone.
    small_files_df = listing_df.filter(col("length") <= split_bytes).drop("length")
    dfs = [small_files_df, _find_skipped_files(fs, root, listing_df)]
    large_files_df = listing_df.filter(col("length") > split_bytes).select(
        "file_path", in_feed(ORDERS)
    )
    for relative_path, is_orders_file in large_files_df.collect():
        path = f"{root}/{relative_path}"
        if is_orders_file:
            header = read_header_line(fs, path)
            line = col("value")
            record = when(~line.isin(header, BOM + header), line)
            content_df = spark.read.text(path).select(
                concat_ws("\n", lit(header), record)
            )
        else:
            content_df = spark.read.text(path, wholetext=True)
        dfs.append(content_df.select(lit(relative_path), "*"))
    return reduce(DataFrame.union, dfs)
