"""Dimensions that arrive as dated full snapshots, and as-of lookups against them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tierlake.functions.dates import calendar_position
from tierlake.operators.joins import (
    NO_HOT_KEYS,
    HotKeys,
    get_broadcast_limit,
    lookup_join,
    measure_bytes,
    row_bytes,
)
from tierlake.schemas import INGEST_DATE
from tierlake.session import checkpoint, materialize_to_parquet

SNAPSHOT_DATE_COL = "_snapshot"

_WORD_BITS = 64
_BITMAP_BYTES = 40
_SKETCH_SIZE = 1000
_MAX_COPIES_PER_KEY = 8


@dataclass(frozen=True)
class SnapshotStats:
    """Statistics for one snapshot: row and key sizes, presence of null keys, and key skew.

    `most_copies` is the estimated row count of the most frequent key, or 0 if none stands out.
    """

    date: str
    row_bytes: int
    key_bytes: int
    lists_null: bool
    most_copies: int


@dataclass(frozen=True)
class MissingKeys:
    """Fact keys missing from a dimension, used to flag those facts without joining the dimension."""

    key: str
    rows: DataFrame
    size: int

    def mark(
        self, facts: DataFrame, flag_col: str, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        joined = lookup_join(
            facts, self.rows, [self.key, INGEST_DATE], "left", self.size, hot_keys
        )
        return joined.withColumn(flag_col, isnull("_listed")).drop("_listed")


@dataclass(frozen=True)
class Dimension:
    """The snapshots of one dimension.

    A fact joins to the latest snapshot on or before its `ingest_date`, and has no match if there
    is none. After `newest()`, every fact joins to the latest snapshot instead. Keys need not be
    unique, and key comparison is null-safe. `gathered` means that rows differing only in their
    date are already in the same partition.
    """

    name: str
    key: str
    rows: DataFrame
    snapshots: Sequence[SnapshotStats]
    pinned: bool = False
    gathered: bool = False

    @classmethod
    def measure(cls, name: str, key: str, df: DataFrame) -> Dimension:
        """Build a dimension, computing snapshot statistics in one pass that collects a row per date."""
        top_keys = call_function(
            "approx_top_k", xxhash64(key), lit(1), lit(_SKETCH_SIZE)
        )
        stats = df.groupBy(INGEST_DATE).agg(
            F.sum(row_bytes(df)),
            F.sum(row_bytes(df, [key, INGEST_DATE])),
            bool_or(isnull(key)),
            zeroifnull(get(top_keys, 0)["count"]),
        )
        return cls(
            name, key, df, [SnapshotStats(*row) for row in sorted(stats.collect())]
        )

    @property
    def dates(self) -> list[str]:
        return [snapshot.date for snapshot in self.snapshots]

    @property
    def attributes(self) -> list[str]:
        return [
            name for name in self.rows.columns if name not in (self.key, INGEST_DATE)
        ]

    @property
    def size(self) -> int:
        return sum(snapshot.row_bytes for snapshot in self.snapshots)

    def newest(self) -> Dimension:
        latest_df = self.rows.filter(col(INGEST_DATE).isin(self.dates[-1:]))
        return replace(self, rows=latest_df, snapshots=self.snapshots[-1:], pinned=True)

    def reduced_to(self, df: DataFrame) -> Dimension:
        """Return a copy backed by `df`, which must be no larger so the measured sizes stay valid."""
        return replace(self, rows=df)

    def counted(self, count_col: str) -> Dimension:
        """Return a copy where `count_col` holds the number of identical rows each row represents.

        Deduplication needs a shuffle, so it is skipped for small dimensions without a skewed key.
        """
        has_few_duplicates = all(
            snapshot.most_copies <= _MAX_COPIES_PER_KEY for snapshot in self.snapshots
        )
        if has_few_duplicates and self.size <= get_broadcast_limit(
            self.rows.sparkSession
        ):
            return self.reduced_to(self.rows.withColumn(count_col, lit(1)))
        # Share one shuffle with history compaction, unless many duplicates must be aggregated first.
        should_colocate = has_few_duplicates and self._may_fold
        df = self._gathered_rows() if should_colocate else self.rows
        counts = df.groupBy(df.columns).agg(count("*").alias(count_col))
        return replace(self, rows=counts, gathered=should_colocate)

    @property
    def _may_fold(self) -> bool:
        """Whether the full history exceeds the broadcast limit while each snapshot fits within it."""
        max_bytes = max((snapshot.row_bytes for snapshot in self.snapshots), default=0)
        return max_bytes <= get_broadcast_limit(self.rows.sparkSession) < self.size

    def _gathered_rows(self) -> DataFrame:
        return (
            self.rows
            if self.gathered
            else self.rows.repartition(self.key, *self.attributes)
        )

    def snapshot_in_force(self) -> Column:
        """Return the 1-based position in `dates` of a row's effective snapshot, or 0 if it has none."""
        if self.pinned:
            return lit(len(self.snapshots))
        return calendar_position(col(INGEST_DATE), self.dates)

    @cached_property
    def _listings(self) -> tuple[DataFrame, int]:
        """One row per key with a bitmask of the snapshots containing it, and an upper size bound.

        Most keys appear in every snapshot, so a long history compacts to the size of one snapshot.
        """
        word, bit = _word_and_bit(self.snapshot_in_force())
        word_aggs = [
            bit_or(when(word == index, _bit_mask(bit))).alias(f"_listed_in_{index}")
            for index in range(len(self.snapshots) // _WORD_BITS + 1)
        ]
        key_masks = (
            self.rows.filter(isnotnull(self.key)).groupBy(self.key).agg(*word_aggs)
        )
        max_bytes = sum(snapshot.key_bytes for snapshot in self.snapshots) * len(
            word_aggs
        )
        if max_bytes <= get_broadcast_limit(key_masks.sparkSession):
            return key_masks, max_bytes
        key_masks = checkpoint(key_masks)
        return key_masks, measure_bytes(key_masks)

    @property
    def has_many_keys(self) -> bool:
        """Whether the keys alone exceed the broadcast limit."""
        return self._listings[1] > get_broadcast_limit(self.rows.sparkSession)

    @cached_property
    def _bitmaps(self) -> tuple[DataFrame, int] | None:
        """One bitmap per snapshot and block of 64 consecutive keys, and their size in bytes.

        None if the keys can be broadcast as they are, or are too sparse for the bitmaps to fit.
        """
        limit = get_broadcast_limit(self.rows.sparkSession)
        key_bytes = sum(snapshot.key_bytes for snapshot in self.snapshots)
        if not key_bytes / _WORD_BITS <= limit < key_bytes:
            return None
        block, bit = _block_and_bit(self.key)
        keys_df = self.rows.filter(isnotnull(self.key))
        keys_df = keys_df.withColumns(
            {"_block": block, SNAPSHOT_DATE_COL: self.snapshot_in_force()}
        )
        num_blocks = keys_df.agg(
            approx_count_distinct(xxhash64("_block", SNAPSHOT_DATE_COL))
        ).first()[0]
        if num_blocks * _BITMAP_BYTES > limit:
            return None
        bitmaps = keys_df.groupBy("_block", SNAPSHOT_DATE_COL).agg(
            bit_or(_bit_mask(bit)).alias("_bitmap")
        )
        bitmaps = materialize_to_parquet(bitmaps, "bitmaps")
        size = measure_bytes(bitmaps)
        return (bitmaps, size) if size <= limit else None

    def has_bitmaps_for(self, facts: DataFrame) -> bool:
        """Return whether `mark` uses broadcast bitmaps for `facts`. Requires integral keys."""
        key_types = (df.schema[self.key].dataType for df in (facts, self.rows))
        return (
            all(isinstance(dtype, IntegralType) for dtype in key_types)
            and self._bitmaps is not None
        )

    def missing(self, fact_keys: DataFrame) -> MissingKeys:
        """Return the unmatched rows of `fact_keys`, which holds distinct (key, `ingest_date`) pairs."""
        flagged = self.mark(
            fact_keys.select(self.key, INGEST_DATE), "_listed", NO_HOT_KEYS
        )
        unmatched = checkpoint(flagged.filter(~col("_listed")))
        return MissingKeys(self.key, unmatched, measure_bytes(unmatched))

    def mark(
        self, facts: DataFrame, flag_col: str, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add a boolean `flag_col` for whether each fact's key exists. Duplicate keys never fan out."""
        if self.has_bitmaps_for(facts):
            lookup, size = self._bitmaps
            block, bit = _block_and_bit(self.key)
            facts = facts.withColumns(
                {"_block": block, SNAPSHOT_DATE_COL: self.snapshot_in_force()}
            )
            join_keys = ["_block", SNAPSHOT_DATE_COL]
            word_cols = ["_bitmap"]
            word = lit(0)
        else:
            lookup, size = self._listings
            join_keys = [self.key]
            word_cols = lookup.columns[1:]
            word, bit = _word_and_bit(col(SNAPSHOT_DATE_COL))
        null_key_snapshots = [
            i for i, snapshot in enumerate(self.snapshots, 1) if snapshot.lists_null
        ]
        key_exists = when(
            isnull(self.key), col(SNAPSHOT_DATE_COL).isin(null_key_snapshots)
        ).otherwise(bit_get(get(array(*word_cols), word), bit).eqNullSafe(1))
        return (
            lookup_join(
                facts, lookup, join_keys, "left", size, hot_keys, null_safe=False
            )
            .withColumn(SNAPSHOT_DATE_COL, self.snapshot_in_force())
            .withColumn(flag_col, key_exists)
            .drop(SNAPSHOT_DATE_COL, "_block", *word_cols)
        )

    @cached_property
    def _versions(self) -> tuple[DataFrame, int] | None:
        """Row versions with a bitmask of the snapshots containing each, and their size in bytes.

        Most rows are unchanged between snapshots, so a history too large to broadcast may fit once
        compacted. None if it already fits, or is too large either way.
        """
        if not self._may_fold:
            return None
        columns = [self.key, *self.attributes]
        word, bit = _word_and_bit(self.snapshot_in_force())
        versions = materialize_to_parquet(
            self._gathered_rows()
            .groupBy(*columns, INGEST_DATE)
            .agg(count("*").alias("_copies"))
            .groupBy(*columns, "_copies", word.alias("_word"))
            .agg(bit_or(_bit_mask(bit)).alias("_listed_in"))
            .withColumn("_copies", explode(sequence(lit(1), "_copies")))
            .drop("_copies"),
            "versions",
        )
        size = measure_bytes(versions)
        return (
            (versions, size)
            if size <= get_broadcast_limit(versions.sparkSession)
            else None
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the attributes can be joined without shuffling the facts."""
        return (
            self.size <= get_broadcast_limit(self.rows.sparkSession)
            or self._versions is not None
        )

    def attach(
        self, facts: DataFrame, how: str = "inner", hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Join the dimension's attributes, returning one row per fact and matching dimension row."""
        null_safe = any(snapshot.lists_null for snapshot in self.snapshots)
        if self._versions is not None:
            return self._attach_versions(facts, how, null_safe)
        join_keys, lookup = [self.key], self.rows
        if not self.pinned:
            join_keys.append(SNAPSHOT_DATE_COL)
            position = self.snapshot_in_force()
            facts, lookup = (
                df.withColumn(SNAPSHOT_DATE_COL, position) for df in (facts, lookup)
            )
        lookup = lookup.drop(INGEST_DATE)
        return lookup_join(
            facts, lookup, join_keys, how, self.size, hot_keys, null_safe
        ).drop(SNAPSHOT_DATE_COL)

    def _attach_versions(
        self, facts: DataFrame, how: str, null_safe: bool
    ) -> DataFrame:
        versions, size = self._versions
        word, bit = _word_and_bit(self.snapshot_in_force())
        facts = facts.withColumns({"_word": word, "_bit": bit})
        join_keys = [self.key, "_word"]
        in_snapshot = bit_get("_listed_in", "_bit") == 1
        joined = lookup_join(
            facts, versions, join_keys, how, size, NO_HOT_KEYS, null_safe, [in_snapshot]
        )
        return joined.drop("_word", "_bit", "_listed_in")


def _word_and_bit(position: Column) -> tuple[Column, Column]:
    return (position / _WORD_BITS).cast("int"), position % _WORD_BITS


def _block_and_bit(key: str) -> tuple[Column, Column]:
    key_value = col(key).cast("bigint")
    return shiftright(key_value, 6), pmod(key_value, lit(_WORD_BITS)).cast("int")


def _bit_mask(bit: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit)
