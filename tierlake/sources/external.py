"""Read an externally written Raw layer: a few large CSV files per date, in any column order."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.schemas import Table
from tierlake.session import no_rows
from tierlake.sources.lake import READ_OPTIONS, DataLake
from tierlake.sources.whole_files import read_header_line


class ExternalRawSource:
    """The RFC 4180 files in `raw/TABLE/ingest_date=DATE` below `root`, as a source for any job.

    The files are read where they lie, may be of any size and are never changed. Each one's columns
    are bound by the names in its header. Further columns are ignored; a missing or doubled column,
    or a malformed record, is an error.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folders = DataLake(spark, root)

    def dates(self, table: Table) -> list[str]:
        return self._folders.dates(table)

    def read(self, table: Table, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the given `dates` (default: all). Files with the same layout share one scan."""
        available_dates = self.dates(table)
        fs = self._folders.files
        selected_dates = (
            available_dates
            if dates is None
            else sorted(set(dates).intersection(available_dates))
        )
        multiline_dates = (
            self._dates_with_line_breaks(table, selected_dates)
            if selected_dates
            else set()
        )
        paths_by_layout = defaultdict(list)
        for date in selected_dates:
            partition_dir = self._folders.folder(table, date)
            for path in (
                f"{partition_dir}/{name}" for name in fs.data_files(partition_dir)
            ):
                header = tuple(next(csv.reader([read_header_line(fs, path)])))
                if any(header.count(name) != 1 for name in table.columns):
                    raise ValueError(
                        f"The header of {path} must name {table.columns} once each"
                    )
                paths_by_layout[header, date in multiline_dates].append(path)
        scans = (
            self._scan(table, *layout, paths)
            for layout, paths in paths_by_layout.items()
        )
        return reduce(DataFrame.union, scans, no_rows(self.spark, table.folder_schema))

    def _dates_with_line_breaks(self, table: Table, dates: Sequence[str]) -> set[str]:
        """Return the dates that may contain multiline records.

        A record can only span lines if a line has unbalanced quotes. Other files are splittable.
        """
        reader = self.spark.read.schema(f"value string, {table.folder_key} string")
        reader = reader.option("basePath", self._folders.location(table))
        lines_df = reader.text([self._folders.folder(table, date) for date in dates])
        line = col("value")
        quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
        multiline_dates_df = (
            lines_df.filter(quote_count % 2 == 1).select(table.folder_key).distinct()
        )
        return {date for (date,) in multiline_dates_df.collect()}

    def _scan(
        self, table: Table, header: Sequence[str], multi_line: bool, paths: list[str]
    ) -> DataFrame:
        fields = [
            (
                table.schema[name]
                if name in table.columns
                else StructField(f"_{i}", StringType())
            )
            for i, name in enumerate(header)
        ]
        # Headers are already validated, and Spark's check would reject the renamed extra columns.
        options = {
            **READ_OPTIONS["csv"],
            "multiLine": multi_line,
            "enforceSchema": True,
        }
        reader = self.spark.read.schema(
            StructType(fields).add(table.folder_key, StringType())
        )
        df = reader.options(basePath=self._folders.location(table), **options).csv(
            paths
        )
        return df.select(table.folder_schema.fieldNames())
