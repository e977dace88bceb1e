"""Staged writes to the lake that can be recovered after a partial failure.

Overwriting a date partition from Raw is safe to retry. Rewriting a layer in place or appending to
it is not: the input may be gone, or the rows already appended. Such jobs first write all output to
a staging directory, mark it ready, and only then apply it. Applying a change is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from tierlake.schemas import LAKE_TABLES, RECEIPT_TABLES, Table
from tierlake.sources.lake import DataLake

Layout = Callable[[DataFrame], DataFrame]

_STAGING_DIR = "_staging"
_HIGH_COMPRESSION_CODECS = {"parquet": "zstd", "json": "gzip"}

# Object stores implement a move as a copy, which is slow enough to be worth parallelizing.
_MAX_PARALLEL_MOVES = 32


class StagedChange:
    """Appends and overwrites, stored in `staging_dir` until they are applied to `lake`."""

    def __init__(self, lake: DataLake, staging_dir: str):
        self._lake = lake
        self._additions = DataLake(lake.spark, f"{staging_dir}/add")
        # These files are never moved into the lake, so they can use stronger compression.
        self._replacements = DataLake(
            lake.spark, f"{staging_dir}/replace", _HIGH_COMPRESSION_CODECS
        )
        self._undated = f"{staging_dir}/undated"
        self._ready = f"{staging_dir}/_READY"
        self._applied = f"{staging_dir}/_APPLIED"

    @property
    def is_ready(self) -> bool:
        return self._lake.files.exists(self._ready)

    def add(self, table: Table, rows: DataFrame) -> None:
        writer = DataLake.dated_writer(table, rows).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(self._additions.location(table))

    def replace(self, table: Table, rows: DataFrame, dates: Iterable[str]) -> None:
        self._replacements.replace(table, rows, dates)

    def replace_undated(self, path: str, rows: DataFrame) -> None:
        """Stage a full overwrite of the unpartitioned Parquet table at `path` under the lake root."""
        rows.write.parquet(f"{self._undated}/{quote(path, safe='')}")

    def apply(self, layout: Layout | None = None) -> None:
        """Apply the change to the lake. `layout` sets the file layout of overwritten partitions."""
        fs = self._lake.files
        if fs.exists(self._applied):
            return
        fs.touch(self._ready)
        for table in (*LAKE_TABLES, *RECEIPT_TABLES.values()):
            self._move_additions(table)
            dates = self._replacements.dates(table)
            if dates:
                staged_df = self._replacements.read(table, dates)
                self._lake.replace(
                    table, layout(staged_df) if layout else staged_df, dates
                )
        for encoded_path in fs.names(self._undated):
            staged_df = self._lake.spark.read.parquet(f"{self._undated}/{encoded_path}")
            staged_df.write.parquet(
                f"{self._lake.root}/{unquote(encoded_path)}", mode="overwrite"
            )
        fs.touch(self._applied)

    def _move_additions(self, table: Table) -> None:
        # Each file is either in staging or in the lake, so a retry never appends it twice.
        fs = self._lake.files
        dates = self._additions.dates(table)
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            futures = [
                pool.submit(
                    fs.move,
                    f"{self._additions.folder(table, date)}/{file_name}",
                    f"{self._lake.folder(table, date)}/{file_name}",
                )
                for date in dates
                for file_name in fs.data_files(self._additions.folder(table, date))
            ]
        for future in futures:
            future.result()
        self._lake.mark_complete(table, dates)


@contextmanager
def staged_change(
    lake: DataLake, purpose: str, layout: Layout | None = None
) -> Iterator[StagedChange]:
    """Yield a `StagedChange` and apply it if the block exits without an exception."""
    with lake.files.working_folder(
        f"{lake.root}/{_STAGING_DIR}", purpose
    ) as staging_dir:
        change = StagedChange(lake, staging_dir)
        yield change
        change.apply(layout)


def apply_pending_changes(lake: DataLake) -> None:
    """Apply changes that an interrupted run marked ready. Call before using derived layers."""
    for dir_name in lake.files.names(f"{lake.root}/{_STAGING_DIR}"):
        change = StagedChange(lake, f"{lake.root}/{_STAGING_DIR}/{dir_name}")
        if change.is_ready:
            change.apply()
