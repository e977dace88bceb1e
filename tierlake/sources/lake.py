"""Read and write date-partitioned tables under a data lake root."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from tierlake.functions.dates import checked_date, is_iso_date, strict_date
from tierlake.schemas import INGEST_DATE, SILVER_SALES, Table
from tierlake.session import no_rows
from tierlake.sources.filesystem import HadoopFileSystem
from tierlake.sources.registration import (
    add_partitions,
    table_exists_at_location,
    quote_identifier,
)

SUCCESS_MARKER = "_SUCCESS"
BATCH_BYTES = 16 * 1024**3

_PUBLICATIONS_DIR = "_published"

# By default, Spark ignores files over a week older than the newest one, and moved files keep their
# original modification time.
_UNLIMITED_FILE_AGE = "100000d"

# RFC 4180 quoting: quotes are escaped by doubling, and a backslash is a literal character.
_COMMON_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Fail fast on a mismatched header or malformed number. Spark's default would turn either into
# nulls, and a null quantity passes the data quality rules.
READ_OPTIONS = {
    "csv": {
        **_COMMON_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

# Multiline CSV is not splittable across tasks, so cap the number of records per file.
WRITE_OPTIONS = {
    "csv": {
        **_COMMON_CSV_OPTIONS,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "2000000",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {"compression": "snappy"},
}

# ID cardinality per file grows with the shop, making dictionary encoding less effective. With it
# disabled, Parquet v2 pages use bit-packed delta encoding instead.
_SILVER_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#order_id": "false",
    "parquet.enable.dictionary#customer_id": "false",
    "parquet.enable.dictionary#product_id": "false",
}


class DataLake:
    """Reads and overwrites date partitions, exposing the partition value as `ingest_date`."""

    def __init__(
        self, spark: SparkSession, root: str, codecs: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._codecs = codecs or {}
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root).rstrip("/")

    def gzipping(self, file_format: str) -> DataLake:
        """Return a copy that gzips `file_format`. Readers infer the codec from the file name."""
        return DataLake(self.spark, self.root, {**self._codecs, file_format: "gzip"})

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.path}"

    def folder(self, table: Table, date: str) -> str:
        return f"{self.location(table)}/{table.folder_key}={checked_date(date)}"

    def dates(self, table: Table) -> list[str]:
        """List partition dates, oldest first. Includes empty partitions and skips other entries."""
        entries = (
            name.partition("=") for name in self.files.names(self.location(table))
        )
        return sorted(
            date
            for key, _, date in entries
            if key == table.folder_key and is_iso_date(date)
        )

    def completed_at(self, table: Table, date: str) -> int | None:
        """Return when the partition was last fully written, or None if it has no success marker."""
        return self.files.modified_at(f"{self.folder(table, date)}/{SUCCESS_MARKER}")

    def note_publication(self, database: str) -> None:
        self.files.touch(f"{self.root}/{_PUBLICATIONS_DIR}/{database}")

    def mark_complete(self, table: Table, dates: Collection[str]) -> None:
        """Add the partitions to any published catalog tables and write their success markers."""
        if not dates:
            return
        for database in self.files.names(f"{self.root}/{_PUBLICATIONS_DIR}"):
            table_name = quote_identifier(database, table.name)
            if table_exists_at_location(self.spark, table_name, self.location(table)):
                add_partitions(self.spark, table_name, table.folder_key, dates)
        for date in dates:
            self.files.touch(f"{self.folder(table, date)}/{SUCCESS_MARKER}")

    def read(self, table: Table, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the given `dates` (default: all) without listing files in other partitions."""
        available_dates = self.dates(table)
        selected_dates = (
            available_dates
            if dates is None
            else sorted(set(dates).intersection(available_dates))
        )
        if selected_dates:
            reader = self.spark.read.format(table.format).schema(table.folder_schema)
            df = reader.options(
                basePath=self.location(table), **READ_OPTIONS[table.format]
            ).load([self.folder(table, date) for date in selected_dates])
        else:
            df = no_rows(self.spark, table.folder_schema)
        return df.withColumnRenamed(table.folder_key, INGEST_DATE)

    def stream(self, table: Table, max_bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
        """Stream each file once regardless of age, ignoring files outside valid date partitions."""
        self.files.make_folder(self.location(table))
        reader = self.spark.readStream.format(table.format).schema(table.folder_schema)
        reader = reader.options(
            basePath=self.location(table), **READ_OPTIONS[table.format]
        )
        reader = reader.options(
            maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        df = reader.load(f"{self.location(table)}/{table.folder_key}=????-??-??")
        df = df.filter(strict_date(col(table.folder_key)).isNotNull())
        return df.withColumnRenamed(table.folder_key, INGEST_DATE)

    def replace(self, table: Table, rows: DataFrame, dates: Iterable[str]) -> None:
        """Overwrite the partitions for `dates` with the matching `rows`, leaving others unchanged.

        All dates are written in one job. A date with no rows gets an empty partition, since dynamic
        partition overwrite alone would leave its old rows in place.
        """
        old_file_by_date = {date: self._any_file(table, date) for date in dates}
        if not old_file_by_date:
            return
        writer = self.dated_writer(
            table, rows.filter(col(INGEST_DATE).isin(*old_file_by_date))
        )
        if table.format in self._codecs:
            writer = writer.option("compression", self._codecs[table.format])
        writer.option("partitionOverwriteMode", "dynamic").save(self.location(table))
        for date, old_file in old_file_by_date.items():
            # File names are unique per job, so a remaining old file means no overwrite happened.
            was_skipped = (
                self.files.exists(old_file)
                if old_file
                else not self._any_file(table, date)
            )
            if was_skipped:
                _build_writer(table, no_rows(self.spark, table.schema)).save(
                    self.folder(table, date)
                )
        self.mark_complete(table, old_file_by_date)

    @staticmethod
    def dated_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for the table's declared columns, partitioned by date."""
        conformed_df = rows.withColumnRenamed(INGEST_DATE, table.folder_key).to(
            table.folder_schema
        )
        return _build_writer(table, conformed_df).partitionBy(table.folder_key)

    def _any_file(self, table: Table, date: str) -> str | None:
        partition_dir = self.folder(table, date)
        return next(
            (
                f"{partition_dir}/{name}"
                for name in self.files.data_files(partition_dir)
            ),
            None,
        )


def _build_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    options = WRITE_OPTIONS[table.format] | (
        _SILVER_ENCODING_OPTIONS if table == SILVER_SALES else {}
    )
    return rows.write.format(table.format).mode("overwrite").options(**options)
