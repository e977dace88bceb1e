"""Read an extract exported by the shop: a directory with one `NAME.parquet` table per feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tierlake.operators.loads import normalize_empty_strings, list_ingest_dates
from tierlake.schemas import INGEST_DATE, ORDERS, RAW_TABLES, Table, build_schema

_WHOLE_FILE_SCHEMA = build_schema(file_path=StringType(), content=StringType())

EXTRACT_SCHEMAS = {
    **{table.name: table.folder_schema for table in RAW_TABLES},
    "redelivered_orders": ORDERS.folder_schema,
    "phone_orders": ORDERS.folder_schema,
    "landing_files": _WHOLE_FILE_SCHEMA,
    "followup_files": _WHOLE_FILE_SCHEMA,
    "quarantine_files": _WHOLE_FILE_SCHEMA,
    "lake_objects": build_schema(
        object_key=StringType(), size_bytes=LongType(), modified_at=TimestampNTZType()
    ),
}


class Extract:
    """Reads feeds from an extract.

    `table` returns a feed as exported. `dates` and `read` let jobs use the extract in place of the
    Raw layer.
    """

    def __init__(self, spark: SparkSession, extract_dir: str):
        self.spark = spark
        self._folder = str(extract_dir).rstrip("/")
        self._dates: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(self.path(name))

    def dates(self, table: Table) -> list[str]:
        if table.name not in self._dates:
            self._dates[table.name] = list_ingest_dates(self.table(table.name))
        return self._dates[table.name]

    def read(self, table: Table, dates: Iterable[str] | None = None) -> DataFrame:
        df = self.table(table.name)
        if dates is not None:
            df = df.filter(col(INGEST_DATE).isin(list(dates)))
        return normalize_empty_strings(df, table)
