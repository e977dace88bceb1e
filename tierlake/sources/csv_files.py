"""Parse and validate incoming CSV files before ingesting them into the lake.

The input is a DataFrame of whole files, with `file_path` and `content`. Spark's CSV reader maps
columns by position and applies one header to all files. Here, each file has its own header and
every error must be traceable to its source file. Files are parsed with column expressions in the
task that reads them, so only counts are shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tierlake.functions.paths import extract_partition_value
from tierlake.functions.text import empty_as_null
from tierlake.schemas import INGEST_DATE, Table
from tierlake.session import materialize_to_parquet

MAX_COLUMNS = 20480
BOM = "\N{BYTE ORDER MARK}"

# Inferred type names mapped to Spark types, ordered from narrowest to widest.
_INFERRED_TYPES = {
    "empty": LongType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}

# Matches an optional quoted section, then everything up to a comma or line ending. Possessive
# quantifiers prevent the regex engine from recursing on long fields.
_QUOTED_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'


@dataclass(frozen=True)
class CsvDialect:
    """Record splitting, field splitting and number formats for a CSV feed."""

    records: Callable[[Column], Column]
    fields: Callable[[Column], Column]
    whole_number: str
    decimal_number: str

    def is_whole(self, value: Column) -> Column:
        return (
            value.rlike(rf"^{self.whole_number}\z")
            & value.try_cast("bigint").isNotNull()
        )

    def is_decimal(self, value: Column) -> Column:
        return value.rlike(rf"^{self.decimal_number}\z")


def _split_plain_fields(record: Column) -> Column:
    unquoted = regexp_replace(record, r'(?<![^,])"([^,]*)"(?![^,])', "$1")
    return split(when(record.contains('"'), unquoted).otherwise(record), ",")


def _split_quoted_records(content: Column) -> Column:
    return regexp_extract_all(
        content, lit(f"{_QUOTED_FIELD_PATTERN}(?:,{_QUOTED_FIELD_PATTERN})*+"), 0
    )


def _split_quoted_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_QUOTED_FIELD_PATTERN})")
    )
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


# One record per line, split on every comma. An unbalanced quote only affects its own line.
PLAIN_DIALECT = CsvDialect(
    records=lambda content: split(content, r"\r?\n"),
    fields=_split_plain_fields,
    whole_number="-?[0-9]{1,18}",
    decimal_number=r"-?[0-9]+(?:\.[0-9]+)?",
)

# RFC 4180: quoted fields may contain commas, line breaks and doubled quotes.
QUOTED_DIALECT = CsvDialect(
    records=_split_quoted_records,
    fields=_split_quoted_fields,
    whole_number="[-+]?[0-9]+",
    decimal_number=r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?",
)


def in_feed(table: Table) -> Column:
    """Check whether `file_path` is a CSV file directly inside one of the table's partitions."""
    path = col("file_path")
    prefix = f"{table.path}/{table.folder_key}="
    return path.startswith(prefix) & path.rlike(rf"^{prefix}[^/]+/[^/]*\.csv\z")


def filter_feed_files(files: DataFrame, table: Table) -> DataFrame:
    """Filter to the table's feed files and add `ingest_date` from the partition path."""
    ingest_date = extract_partition_value(col("file_path"), table.folder_key)
    return files.filter(in_feed(table)).withColumn(INGEST_DATE, ingest_date)


def _split_files_into_records(files: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Return one row per file with its non-empty `records`, parsing the first as `header`."""
    content = col("content")
    text = when(content.startswith(BOM), substr(content, lit(2))).otherwise(content)
    return (
        files.withColumn("file_size_bytes", octet_length(content).cast("bigint"))
        .withColumn("records", _evaluate_once(array_remove(dialect.records(text), "")))
        .withColumn("header", _evaluate_once(dialect.fields(get("records", 0))))
        .withColumn("width", size("header"))
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that predicate pushdown does not duplicate it."""
    return explode(array(expr))


def _explode_data_records(
    split_files_df: DataFrame, dialect: CsvDialect, column_names: Sequence[str] = ()
) -> DataFrame:
    """Return one row per data `record`. A file with no data records yields one row with nulls.

    The header index of each of `column_names` is resolved once per file, for use by `_get_field`.
    """
    header_indexes = {
        f"_place_{index}": (array_position("header", name) - 1).cast("int")
        for index, name in enumerate(column_names)
    }
    data_records = F.slice("records", 2, size("records"))
    return (
        split_files_df.withColumns(header_indexes)
        .select("*", posexplode_outer(data_records).alias("record_no", "record"))
        .withColumn("record_no", col("record_no") + 1)
        .withColumn("fields", _evaluate_once(dialect.fields(col("record"))))
    )


def _get_field(index: int) -> Column:
    return empty_as_null(get("fields", col(f"_place_{index}")))


def _matches_header_width() -> Column:
    return size("fields") == col("width")


def _cast_fields(schema: StructType) -> list[Column]:
    return [
        _get_field(index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


class CsvDelivery:
    """Validates a feed's files against a declared schema, matching columns by header name."""

    def __init__(self, files: DataFrame, table: Table, dialect: CsvDialect):
        self._schema = table.schema
        header_checks = (
            col("width") - size(array_remove("header", name)) == 1
            for name in table.columns
        )
        file_error = (
            when(isnull("file_size_bytes"), "hidden")
            .when(isnull("header"), "empty")
            .when(~reduce(operator.and_, header_checks), "bad_header")
        )
        split_files_df = _split_files_into_records(
            filter_feed_files(files, table), dialect
        ).withColumn("file_fault", file_error)

        record_error = when(isnull("record"), None).when(
            ~_matches_header_width(), "wrong_field_count"
        )
        type_checks = {LongType(): dialect.is_whole, DoubleType(): dialect.is_decimal}
        for index, field in enumerate(table.schema):
            if field.dataType in type_checks:
                value = _get_field(index)
                is_malformed = value.isNotNull() & ~type_checks[field.dataType](value)
                record_error = record_error.when(is_malformed, f"bad_{field.name}")
        self._records = _explode_data_records(
            split_files_df, dialect, table.columns
        ).withColumn("fault", coalesce("file_fault", record_error))

    def rows(self) -> DataFrame:
        """Return the valid records, cast to the schema, with their file's date, path and size."""
        valid_df = self._records.filter(isnotnull("record") & isnull("fault"))
        return valid_df.select(
            *_cast_fields(self._schema), INGEST_DATE, "file_path", "file_size_bytes"
        )

    def outcomes(self) -> DataFrame:
        """Return `rows` and `faults` together in a single pass, with at least one row per file."""
        is_valid = isnotnull("record") & isnull("fault")
        return self._records.select(
            "file_path",
            INGEST_DATE,
            isnull("file_fault").alias("usable_file"),
            when(is_valid, struct(*_cast_fields(self._schema))).alias("row"),
            "record_no",
            when(~is_valid, col("record")).alias("record"),
            "fault",
        )

    def faults(self) -> DataFrame:
        """Return all invalid records and rejected files, including those with no records."""
        return self._records.filter(isnotnull("fault")).select(
            "file_path", INGEST_DATE, "record_no", "record", "fault"
        )

    def verdicts(self) -> DataFrame:
        """Return each file's total and invalid record counts and most severe validation status."""
        record = col("record")
        counts_df = self._records.groupBy("file_path", INGEST_DATE, "file_fault").agg(
            count(record).alias("data_lines"),
            count_if(record.isNotNull() & isnotnull("fault")).alias("bad_lines"),
        )
        status_from_counts = (
            when(col("data_lines") == 0, "no_rows")
            .when(col("bad_lines") > 0, "bad_lines")
            .otherwise("ok")
        )
        return counts_df.withColumn(
            "verdict", coalesce("file_fault", status_from_counts)
        ).drop("file_fault")

    def sort_out(self, errors_path: str) -> DataFrame:
        """Parse each file once, write the errors to `errors_path`, and return all `outcomes`."""
        outcomes_df = materialize_to_parquet(self.outcomes(), "delivery")
        outcomes_df.filter(isnotnull("fault")).drop("usable_file", "row").write.parquet(
            errors_path
        )
        return outcomes_df

    def load(self, errors_path: str) -> DataFrame:
        """Write the errors to `errors_path` for the sender to fix, and return the valid records."""
        return select_valid_records(self.sort_out(errors_path))


def select_valid_records(outcomes_df: DataFrame) -> DataFrame:
    """Select the valid, typed records from `CsvDelivery.outcomes`, with file date and path."""
    return outcomes_df.filter(isnotnull("row")).select(
        "row.*", INGEST_DATE, "file_path"
    )


def _infer_value_types(files: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Return one row per record and column, with `kind` as an index into `_INFERRED_TYPES`."""
    cells_df = _explode_data_records(
        _split_files_into_records(files, dialect), dialect
    ).select("*", posexplode("header").alias("index", "column_name"))
    value = get("fields", col("index"))
    type_index = (
        when(value.isNull() | (value == "") | ~_matches_header_width(), 0)
        .when(dialect.is_whole(value), 1)
        .when(dialect.is_decimal(value), 2)
        .otherwise(3)
    )
    position = (col("index") + 1).alias("position")
    return cells_df.select(
        "file_path", INGEST_DATE, position, "column_name", type_index.alias("kind")
    )


def infer_schema(files: DataFrame, dialect: CsvDialect) -> StructType:
    """Infer a schema using the narrowest type that fits each column's values across all files."""
    columns = (
        _infer_value_types(files, dialect)
        .groupBy("column_name")
        .agg(F.min("position").alias("position"), F.max("kind").alias("kind"))
        .orderBy("position", "column_name")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"Over {MAX_COLUMNS} different column names; do the files have headers?"
        )
    data_types = list(_INFERRED_TYPES.values())
    return StructType(
        [StructField(row.column_name, data_types[row.kind]) for row in columns]
    )


def read_with_inferred_schema(files: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Parse files that have an `ingest_date` with an inferred schema. Wrong field counts raise."""
    schema = infer_schema(files, dialect)
    records_df = _explode_data_records(
        _split_files_into_records(files, dialect), dialect, schema.fieldNames()
    )
    error_message = format_string(
        "Wrong field count in %s, record %d", "file_path", "record_no"
    )
    fields = when(_matches_header_width(), col("fields")).otherwise(
        raise_error(error_message)
    )
    validated_df = records_df.filter(isnotnull("record")).withColumn("fields", fields)
    return validated_df.select(*_cast_fields(schema), INGEST_DATE)


def summarize_schema_drift(
    files: DataFrame, table: Table, dialect: CsvDialect
) -> DataFrame:
    """Count files by ingest date, column position, column name and inferred type."""
    group_cols = [INGEST_DATE, "position", "column_name"]
    file_types_df = (
        _infer_value_types(filter_feed_files(files, table), dialect)
        .groupBy("file_path", *group_cols)
        .agg(get(lit(list(_INFERRED_TYPES)), F.max("kind")).alias("inferred_type"))
    )
    declared_fields = lit([field.simpleString() for field in table.schema])
    inferred_field = concat_ws(":", "column_name", "inferred_type")
    return (
        file_types_df.groupBy(*group_cols, "inferred_type")
        .agg(count("*").alias("files"))
        .withColumn(
            "as_declared",
            inferred_field.eqNullSafe(get(declared_fields, col("position") - 1)),
        )
    )
