"""Deterministic pseudorandom values derived from a seed and each row's identity columns.

`rand(seed)` depends on partitioning and can produce different values when a task is retried.
Hashing the identity columns gives reproducible values on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    get,
    isnull,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

_FRACTION_BITS = 52


class RandomDraws:
    """Per-row random value generator. Draws with different labels are independent."""

    def __init__(self, seed: int, identity: Sequence[str]):
        # xxhash64 skips nulls, so add null flags to distinguish (null, 1) from (1, null).
        null_flags = [isnull(col_name) for col_name in identity]
        self._row = xxhash64(lit(seed).cast("bigint"), *identity, *null_flags)

    def unit(self, label: str | Column) -> Column:
        """Return a uniform random value in the open interval (0, 1)."""
        bits = shiftrightunsigned(xxhash64(lit(label), self._row), 64 - _FRACTION_BITS)
        return (bits + 0.5) / float(2**_FRACTION_BITS)

    def chance(self, label: str, probability: float) -> Column:
        if not 0 <= probability <= 1:
            raise ValueError(f"A probability lies between 0 and 1, got {probability}")
        return self.unit(label) < probability

    def uniform(self, label: str, low: float, high: float) -> Column:
        return self.unit(label) * (high - low) + low

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniform random integer from `low` to `high`, inclusive."""
        return floor(self.unit(label) * (high - low + 1)) + low

    def pick(self, label: str, options: Column | Sequence[str]) -> Column:
        """Return an element chosen uniformly at random from a list or an array column."""
        array = options if isinstance(options, Column) else lit(list(options))
        return get(array, (self.unit(label) * size(array)).cast("int"))
