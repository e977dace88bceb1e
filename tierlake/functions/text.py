"""Text normalization helpers. None is applied implicitly: the lake stores text as delivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    to_json,
    trim,
    upper,
)


def is_non_empty(text: Column) -> Column:
    """Return true unless the text is null or empty. Never null; whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def clean_label(text: Column, default: str = "UNKNOWN") -> Column:
    """Trim and uppercase the text, returning `default` if the result is null or empty."""
    return coalesce(empty_as_null(upper(trim(text))), lit(default))


def comparable_text(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and trim, returning null if the result is empty."""
    return empty_as_null(trim(regexp_replace(lower(text), r"[ \t\r\n]+", " ")))


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize the columns as a JSON object, preserving nulls, arrays and non-ASCII text."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
