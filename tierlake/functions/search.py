"""Binary search over a short list of literals, as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def search_sorted(value: Column, bounds: Sequence[str | float]) -> Column:
    """Count the sorted `bounds` that are <= `value` using binary search. Return 0 for null."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        return when(value >= bounds[middle], search(middle + 1, high)).otherwise(
            search(low, middle)
        )

    return search(0, len(bounds))
