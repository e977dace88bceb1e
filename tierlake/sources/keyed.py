"""A merge-on-read table with one row per key that supports small upserts without a full rewrite."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Collection
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import StructType

from tierlake.session import checkpoint, no_rows
from tierlake.sources.filesystem import HadoopFileSystem
from tierlake.sources.versioned import NO_VERSION

_STATE_FILE = "_STATE"
_KEY_RANGE_BITS = 5


class KeyedTable:
    """A table stored as Parquet segments, sorted by the integer `key` and merged on read.

    `merge_fn` must reduce its input to one row per key, regardless of row order. Each upsert writes
    a new segment directory and compacts into it the segments that are at most twice its size, so
    both write amplification and the segment count are logarithmic. A state file, written last,
    lists the active segments; later upserts overwrite inactive ones. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key, self._merge = key, merge_fn
        self._files = HadoopFileSystem(spark, path)

    def _state(self) -> tuple[int, dict[str, int]]:
        """Return the current version and the row count of each active segment."""
        state_paths = (
            f"{self._path}/{name}/{_STATE_FILE}"
            for name in self._files.names(self._path)
        )
        payloads = (
            self._files.read(state_path)
            for state_path in state_paths
            if self._files.exists(state_path)
        )
        states = [json.loads(payload) for payload in payloads if payload]
        return tuple(max(states, key=operator.itemgetter(0), default=(NO_VERSION, {})))

    def _rows(self, segments: Collection[str]) -> DataFrame:
        if not segments:
            return no_rows(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*(f"{self._path}/{name}" for name in segments))

    @property
    def stored_rows(self) -> int:
        """The row count of `entries`, taken from the state file without scanning the data."""
        return sum(self._state()[1].values())

    def entries(self) -> DataFrame:
        """Return the unmerged rows, with at most one row per key in each segment."""
        return self._rows(self._state()[1])

    def read(self) -> DataFrame:
        segments = self._state()[1]
        return (
            self._merge(self._rows(segments))
            if len(segments) > 1
            else self._rows(segments)
        )

    def entries_near(self, keys_df: DataFrame) -> DataFrame:
        """Filter `entries` to a few key ranges covering `keys_df`, so Parquet can skip pages."""
        return self.entries().filter(_build_key_range_filter(keys_df, self._key))

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert `df`, which must have one row per key. No-op if `version` was already reached."""
        current_version, segments = self._state()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        df = checkpoint(df.to(self._schema))
        row_count, to_compact = df.count(), []
        for name in sorted(segments, key=segments.get):
            if segments[name] <= 2 * row_count:
                to_compact.append(name)
                row_count += segments[name]
        if to_compact:
            df = self._merge(df.union(self._rows(to_compact))).to(self._schema)

        new_segment = next(name for name in map(str, count()) if name not in segments)
        df.sortWithinPartitions(self._key).write.parquet(
            f"{self._path}/{new_segment}", "overwrite"
        )
        retained_segments = {
            name: segments[name] for name in segments if name not in to_compact
        }
        state = [
            version,
            retained_segments
            | {
                new_segment: (
                    self._rows([new_segment]).count() if to_compact else row_count
                )
            },
        ]
        self._files.write(
            f"{self._path}/{new_segment}/{_STATE_FILE}", json.dumps(state).encode()
        )


def _build_key_range_filter(keys_df: DataFrame, key_name: str) -> Column:
    key = col(key_name)
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(key, max((max_key - min_key).bit_length() - _KEY_RANGE_BITS, 0))
    ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(
        operator.or_, (key.between(lower, upper) for _, lower, upper in ranges)
    )
