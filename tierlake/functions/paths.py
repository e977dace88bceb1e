"""Parse and build the lake's `LAYER/TABLE/key=DATE/NAME` partition paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
)

from tierlake.functions.dates import strict_date
from tierlake.functions.text import empty_as_null
from tierlake.schemas import Table

_PARTITION_PATH_PATTERN = r"^([^/]+/[^/]+)/(?:ingest_date|data)=([^/]+)/"


def build_partition_path(table: Table, date: Column) -> Column:
    """Build the path of the table's `date` partition, relative to the lake root."""
    return concat(lit(f"{table.path}/{table.folder_key}="), date, lit("/"))


def extract_partition_value(path: Column, key: str) -> Column:
    """Extract VALUE from the first `key=VALUE` folder in the path, or null if there is none."""
    return empty_as_null(regexp_extract(path, f"(?:^|/){key}=([^/]*)/", 1))


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return left(path, length(path) - length(file_name(path)))


def is_data_file(name: Column) -> Column:
    """Return false for marker and checksum files (`_` or `.` prefix), which readers skip."""
    return name.rlike("^[^_.]")


def extract_table_path(path: Column) -> Column:
    """Extract the `LAYER/TABLE` prefix from a path at or below a partition folder."""
    return regexp_extract(path, _PARTITION_PATH_PATTERN, 1)


def extract_partition_date(path: Column) -> Column:
    """Extract the partition date, or null if the path is not in a partition with a valid date."""
    return strict_date(regexp_extract(path, _PARTITION_PATH_PATTERN, 2)).cast("string")


def is_partition_folder(folder: Column) -> Column:
    """Return true for a date partition folder itself, but not for its subfolders."""
    return (
        folder.rlike(_PARTITION_PATH_PATTERN + r"\z")
        & extract_partition_date(folder).isNotNull()
    )
