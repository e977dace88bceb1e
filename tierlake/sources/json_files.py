"""Parse archived JSON files, each containing either a single array of records or JSON Lines.

The input is a DataFrame of whole files, with `file_path` and `content`. Spark's JSON reader assumes
one layout for all files and silently returns the wrong record count for any that differ, so this
module detects the layout per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    posexplode,
    size,
    split,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tierlake.functions.paths import extract_partition_value
from tierlake.schemas import INGEST_DATE, Table, build_schema
from tierlake.session import generate_unique_name

# A unique key that cannot collide with keys in the input files.
_END_SENTINEL = generate_unique_name("end")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap JSON text in an envelope so that trailing content can be detected.

    Spark's parsers stop after the first value. `_END_SENTINEL` is the next key only if `text` has
    nothing after that value.
    """
    return concat(lit('{"parts":{"value":'), text, lit(f',"{_END_SENTINEL}":null}}}}'))


def _unwrap_envelope(envelope: Column) -> Column:
    def is_valid(parsed: Column) -> Column:
        parts = parsed["parts"]
        return (
            (size(parts) == 2)
            & map_contains_key(parts, _END_SENTINEL)
            & parsed["corrupt"].isNull()
        )

    # Wrapping in an array parses the text only once, regardless of how many fields are accessed.
    return get(F.filter(array(envelope), is_valid), 0)["parts"]["value"]


def _build_envelope_schema(data_type: DataType) -> StructType:
    return build_schema(parts=MapType(StringType(), data_type), corrupt=StringType())


def _parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value of `data_type`."""
    return _unwrap_envelope(
        from_json(
            _wrap_in_envelope(text),
            _build_envelope_schema(data_type),
            _STRICT_JSON_OPTIONS,
        )
    )


def _split_json_array(json_array: Column) -> Column:
    """Split a JSON array into one JSON string per element. A malformed array is left unsplit."""
    envelope = try_parse_json(_wrap_in_envelope(json_array))
    elements = _unwrap_envelope(
        envelope.try_cast(_build_envelope_schema(ArrayType(VariantType())))
    )
    return coalesce(
        transform(elements, lambda element: to_json(element)), array(json_array)
    )


def _pieces(content: Column, schema: StructType) -> Column:
    """Split a file into lines or array elements, each with its parsed `record` or raw `text`."""

    def build_entry(text: Column, record: Column) -> Column:
        return struct(text.alias("text"), record.alias("record"))

    is_array = content.rlike(r"^\s*\[")
    parsed_array = when(is_array, _parse_json_strict(content, ArrayType(schema)))
    raw_records = when(is_array, _split_json_array(content)).otherwise(
        split(content, "\n")
    )
    return coalesce(
        transform(parsed_array, lambda record: build_entry(lit("null"), record)),
        transform(
            raw_records,
            lambda text: build_entry(text, _parse_json_strict(text, schema)),
        ),
    )


def _widen_integers_to_decimal(schema: StructType) -> StructType:
    """Widen long fields to decimals, which accept `7.0` and, unlike doubles, keep all 64 bits."""
    return StructType(
        [
            (
                StructField(field.name, DecimalType(19, 0))
                if field.dataType == LongType()
                else field
            )
            for field in schema
        ]
    )


def _has_long_overflow(record: Column, schema: StructType) -> Column:
    """Check whether any field widened by `_widen_integers_to_decimal` overflows a 64-bit long."""
    long_values = [
        record[field.name] for field in schema if field.dataType == LongType()
    ]
    return array_contains(
        array(*(~value.between(-(2**63), 2**63 - 1) for value in long_values)), True
    )


class JsonArchive:
    """Parses a table's JSON array and JSON Lines files using its declared schema."""

    def __init__(self, files: DataFrame, table: Table):
        self._schema = table.schema
        entries = _pieces(col("content"), _widen_integers_to_decimal(table.schema))
        exploded_df = files.select(
            "file_path",
            extract_partition_value(col("file_path"), table.folder_key).alias(
                INGEST_DATE
            ),
            posexplode(entries).alias("index", "piece"),
        )
        record = col("piece.record")
        has_overflow = _has_long_overflow(record, table.schema)
        self._pieces = exploded_df.withColumns(
            {
                "text": when(has_overflow, to_json(record)).otherwise(
                    col("piece.text")
                ),
                "record": when(has_overflow, None).otherwise(record),
            }
        )

    def rows(self) -> DataFrame:
        """Return one typed row per record. Missing fields are null and unknown ones are ignored."""
        record = col("record")
        columns = [
            record[field.name].cast(field.dataType).alias(field.name)
            for field in self._schema
        ]
        return self._pieces.filter(record.isNotNull()).select(
            *columns, INGEST_DATE, "file_path"
        )

    def faults(self) -> DataFrame:
        """Return malformed arrays, lines and array elements, with their position in the file."""
        malformed_df = self._pieces.filter(isnull("record") & col("text").rlike(r"\S"))
        position = (col("index") + 1).alias("position")
        return malformed_df.select("file_path", INGEST_DATE, position, "text")

    def load(self, errors_path: str) -> DataFrame:
        """Write the malformed records to `errors_path`, and return the valid records."""
        self.faults().write.parquet(errors_path)
        return self.rows()
