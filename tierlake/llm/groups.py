"""Skew-aware group aggregates for tables in which one key may account for most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, lit

from tierlake.session import get_shuffle_partitions

# The default sketch size detects any group large enough to fill a task, for up to 8,192 tasks.
_COUNTERS_PER_TASK = 8
_MIN_COUNTERS, _MAX_COUNTERS = 2**12, 2**16
_MAX_SUMMARIES = 2048

# Groups below this size cannot overload a task, even if they dominate a small table.
_MIN_HEAVY_ROWS = 100


def find_heavy_hitters(df: DataFrame, key: str, counters: int | None = None) -> list:
    """Return up to `counters` frequent values of a numeric or string column in a single pass.

    `approx_top_k` uses a Misra-Gries sketch: each task keeps a bounded set of counters and
    decrements them all when it is full, and the per-task sketches are merged. Any value in more
    than about 7 / `counters` of the rows is guaranteed to be detected. The counts are estimates
    and are not returned.
    """
    default_counters = _COUNTERS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counters = counters or min(max(default_counters, _MIN_COUNTERS), _MAX_COUNTERS)
    sketch = call_function("approx_top_k", col(key), lit(counters), lit(counters))
    top_k = (
        df.filter(col(key).isNotNull()).coalesce(_MAX_SUMMARIES).agg(sketch).first()[0]
    )
    return [value for value, estimate in top_k if estimate >= _MIN_HEAVY_ROWS]


def is_in_values(df: DataFrame, key: str, values: list) -> Column:
    """Build an `isin` predicate for many integers or hex digests as a single SQL expression."""
    data_type = df.schema[key].dataType.simpleString()
    literals = ", ".join(f"CAST('{value}' AS {data_type})" for value in values)
    return F.expr(f"{key} IN ({literals})") if values else lit(False)


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add `aggregates` to each row, computed over all rows with the same non-null `key`.

    Hot keys are aggregated map-side and their results are broadcast, so their rows are never
    shuffled. All other rows are shuffled once. `df` is scanned several times and should be
    materialized first.
    """
    is_hot = is_in_values(df, key, find_heavy_hitters(df, key))
    window = Window.partitionBy(key)
    cold_rows = df.filter(~is_hot).withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    hot_rows = df.filter(is_hot)
    hot_aggregates = hot_rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return cold_rows.unionByName(hot_rows.join(broadcast(hot_aggregates), key))
