"""Helpers for `yyyy-MM-dd` date strings, the lake's storage format for dates."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, datediff, get, lit, when

from tierlake.functions.search import search_sorted

# Reject year 0000, which does not exist in the Gregorian calendar.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_iso_date(text: str) -> bool:
    try:
        return datetime.date.fromisoformat(text).isoformat() == text
    except (TypeError, ValueError):
        return False


def checked_date(text: str) -> str:
    if not is_iso_date(text):
        raise ValueError(f"Expected a real date written yyyy-MM-dd, got {text!r}")
    return text


def today() -> str:
    return datetime.date.today().isoformat()


def strict_date(text: Column) -> Column:
    """Parse `text` strictly as `yyyy-MM-dd`, returning null for malformed or invalid dates.

    A plain cast would also accept padding, single-digit months and trailing times.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def days_between(start_date: Column, end_date: Column) -> Column:
    return datediff(end_date.cast("date"), start_date.cast("date"))


def days_before(date: Column, days: Column | int) -> Column:
    return date_sub(date.cast("date"), days).cast("string")


def calendar_position(date: Column, calendar: Sequence[str]) -> Column:
    """Return the 1-based position of the latest `calendar` date on or before `date`, or 0 if none.

    `calendar` must be sorted. Using the position as a join key turns an as-of join into an
    equi-join. The expression is a binary search, so years of daily snapshots cost about a dozen
    comparisons per row.
    """
    return search_sorted(date, calendar)


def calendar_date(position: Column, calendar: Sequence[str]) -> Column:
    """Return the calendar date at the 1-based `position`, or null if out of range."""
    return get(lit(list(calendar)).cast("array<string>"), position - 1)


def shift_calendar_date(date: Column, calendar: Sequence[str], offset: int) -> Column:
    """Return the calendar date `offset` positions after `date`, or null if out of range."""
    return calendar_date(calendar_position(date, calendar) + offset, calendar)
