"""Register external tables over the data lake, and run SQL statements with persisted results."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from tierlake.schemas import INGEST_DATE, LAKE_TABLES, Table
from tierlake.session import generate_unique_name
from tierlake.sources.lake import READ_OPTIONS, WRITE_OPTIONS, DataLake
from tierlake.sources.registration import (
    add_partitions,
    table_exists_at_location,
    quote_identifier,
    quote_string_literal,
)

log = logging.getLogger(__name__)

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"


def create_database(lake: DataLake, database: str) -> None:
    """Create the database if it does not exist, storing its managed tables under the lake root."""
    location = quote_string_literal(f"{lake.root}/databases/{database}")
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location}"
    )


def register_table(lake: DataLake, database: str, table: Table) -> None:
    """Create an external table at the table's location without moving or modifying any files."""
    table_name = quote_identifier(database, table.name)
    if lake.spark.catalog.tableExists(table_name):
        if not table_exists_at_location(lake.spark, table_name, lake.location(table)):
            raise ValueError(
                f"{table_name} already describes other files; publish to another database"
            )
        return
    options = {**WRITE_OPTIONS[table.format], **READ_OPTIONS[table.format]}
    options_sql = ", ".join(
        f"{key} {quote_string_literal(value)}" for key, value in options.items()
    )
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({table.folder_schema.toDDL()}) "
        f"USING {table.format} OPTIONS ({options_sql}) "
        f"PARTITIONED BY ({quote_identifier(table.folder_key)}) "
        f"LOCATION {quote_string_literal(lake.location(table))}"
    )


def register_partitions(lake: DataLake, database: str, table: Table) -> None:
    """Register all date partitions, including externally written ones. Warn if there are none."""
    table_name = quote_identifier(database, table.name)
    dates = lake.dates(table)
    if dates:
        add_partitions(lake.spark, table_name, table.folder_key, dates)
    else:
        log.warning(
            "%s has no dated folders below %s", table_name, lake.location(table)
        )


def publish_tables(
    lake: DataLake, database: str, tables: Sequence[Table] = LAKE_TABLES
) -> None:
    """Register the tables in the catalog. Subsequent jobs keep their partitions up to date."""
    create_database(lake, database)
    for table in tables:
        register_table(lake, database, table)
        register_partitions(lake, database, table)
    lake.note_publication(database)


def read_catalog_table(spark: SparkSession, database: str, table: Table) -> DataFrame:
    """Read a table from the catalog, renaming its partition column to `ingest_date`."""
    df = spark.table(quote_identifier(database, table.name))
    return df.withColumnRenamed(table.folder_key, INGEST_DATE)


def get_results_dir(lake: DataLake) -> str:
    return f"{lake.root}/query-results"


@dataclass(frozen=True)
class StatementResult:
    """Outcome of a SQL statement. `result_path` is None if it failed or returned no columns."""

    status: str
    result_path: str | None = None
    error: str | None = None


@contextmanager
def _use_database(spark: SparkSession, database: str | None) -> Iterator[None]:
    previous_database = spark.catalog.currentDatabase()
    if database:
        spark.catalog.setCurrentDatabase(quote_identifier(database))
    try:
        yield
    finally:
        if database:
            spark.catalog.setCurrentDatabase(previous_database)


def _disambiguate_column_names(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position.

    `SELECT *` over a join can produce duplicate names, which cannot be written to files.
    """
    name_counts = Counter(name.lower() for name in df.columns)
    indexed_columns = enumerate(df.columns, 1)
    return df.toDF(
        *(
            name if name_counts[name.lower()] == 1 else f"{name}_{i}"
            for i, name in indexed_columns
        )
    )


def _to_csv_field(field: StructField) -> Column:
    """Convert a column to a CSV-compatible type, serializing nested values as JSON."""
    value = col(quote_identifier(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        value = to_json(value, WRITE_OPTIONS["json"])
    elif isinstance(field.dataType, NullType):
        value = value.cast("string")
    return value.alias(field.name)


def run_statement(
    spark: SparkSession,
    statement: str,
    results_dir: str,
    database: str | None = None,
    warn_only: bool = False,
    result_format: str = "parquet",
) -> StatementResult:
    """Run a SQL statement in `database` and write the result to a new directory in `results_dir`.

    In CSV output, nested values are serialized as JSON and nulls are written as empty fields.
    Errors are raised unless `warn_only` is set, which logs them and returns a failed result.
    """
    result_path = f"{results_dir}/{generate_unique_name('execution')}"
    try:
        with _use_database(spark, database):
            df = spark.sql(statement)
            if not df.columns:
                return StatementResult(SUCCEEDED)
            df = _disambiguate_column_names(df)
            if result_format == "csv":
                df = df.select(*map(_to_csv_field, df.schema))
            df.write.format(result_format).options(**WRITE_OPTIONS[result_format]).save(
                result_path
            )
    except (PySparkException, Py4JJavaError) as error:
        if not warn_only:
            raise
        log.warning("Statement failed: %s", error)
        return StatementResult(FAILED, error=str(error))
    return StatementResult(SUCCEEDED, result_path)
