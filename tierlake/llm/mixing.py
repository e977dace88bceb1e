"""Resample sources to target weights by capped water-filling, using only built-in functions.

The sampling plan has one row per source. Applying it requires only a document's source and id, so
texts are read once to count their words and are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    get,
    isnan,
    least,
    lit,
    regexp_count,
    rint,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tierlake.llm.tables import Workspace, doc_id, materialize, text_or_empty, workspace
from tierlake.operators.joins import lookup_join, measure_bytes, null_safe_join
from tierlake.operators.ranking import with_running_totals

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's cutoff is refined in three passes, which leave this many low bits of the sampling
# hash unresolved. Window partitions thus hold 2^8 rows, then 2^12, then a millionth of the source.
_OPEN_BITS = (54, 42, 0)
_DRAW_BITS = 62


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""
    sources = docs.groupBy(col("source").cast("string").alias("source")).count()
    ranked = with_running_totals(sources, [asc_nulls_last("source")], "count")
    index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit([float(w) for w in weights]), index).alias("weight")
    )


class SourceMixer:
    """Compute per-document repeat counts so that word counts per source match the target weights.

    `weights` has `source` and `weight` columns. The total word budget is `share` times the corpus
    word count. Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to
    the other sources by weight. A source's target is first rounded to the nearest whole number of
    epochs. To close the remaining gap, some documents are sampled one more or one fewer time. They
    are chosen in a pseudorandom order based on `seed` for as long as they fit, followed by the
    document closest in size to the remainder, if it reduces the error. The result does not depend
    on partitioning or row order.

    A null source is treated like any other. Sources without a positive weight are excluded, and
    multiple weights for a source are summed. Null and empty texts have no words and are never
    sampled; long texts are never split. Rows in a source with the same id, or a null id, are each
    counted and get the same repeat count. Other columns are ignored, and empty input returns no
    rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "The share cannot be negative, and at least one epoch is needed"
            )
        self._docs, self._seed = docs, seed
        word_count = (
            regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("size")
        )
        self._sizes = materialize(
            docs.select(doc_id(), *self._source_and_draw(), word_count), "sizes"
        )
        with workspace(docs.sparkSession, "mix") as ws:
            sources = ws.store(_join_source_weights(self._sizes, weights), "sources")
            targets = sources.withColumn(
                "target", _compute_capped_target(sources, share, max_epochs)
            )
            self.plan = materialize(
                _build_sampling_plan(self._sizes, targets, ws), "mix_plan"
            )

    def _source_and_draw(self) -> list[Column]:
        sampling_hash = shiftrightunsigned(
            xxhash64(lit(self._seed), doc_id()), 64 - _DRAW_BITS
        )
        return [
            col("source").cast("string").alias("source"),
            sampling_hash.alias("draw"),
        ]

    def _with_repeats(self, df: DataFrame, has_words: Column) -> DataFrame:
        is_selected = (col("draw") < col("cut")) | col("draw").eqNullSafe(col("filler"))
        adjustment = when(is_selected, signum("surplus")).otherwise(0)
        repeats = when(has_words, col("epochs") - adjustment).otherwise(0)
        return _join_sources(df, self.plan).withColumn("repeats", repeats.cast("int"))

    def counts(self) -> DataFrame:
        """Return each row's word count, its source's size and target, and the words `taken`."""
        sampled_words = (col("size") * col("repeats")).alias("taken")
        return self._with_repeats(self._sizes, col("size") > 0).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "repeats",
        )

    def documents(self) -> DataFrame:
        """Return each input row as many times as it is sampled, preserving all columns."""
        keyed_docs = self._docs.select(
            struct("*").alias("row"), *self._source_and_draw()
        )
        with_repeats = self._with_repeats(
            keyed_docs, col("row.text").rlike(_WORD_PATTERN)
        )
        copies = explode(array_repeat(lit(0), col("repeats")))
        return with_repeats.select("row", copies).select("row.*")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(df, sources, ["source"], lookup_bytes=measure_bytes(sources))


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & ~isnan(weight))
    valid_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return null_safe_join(sources, valid_weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )


def _compute_capped_target(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute each source's target word count by water-filling.

    The level (words per unit of weight) is raised until it covers the capped sources' shortfall.
    """
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_words * share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(capacity.cast("double"), weight * level)
        level = next_level


def _build_sampling_plan(
    doc_sizes: DataFrame, targets: DataFrame, ws: Workspace
) -> DataFrame:
    """Compute each source's whole `epochs` and the resulting `surplus` over its target.

    The surplus is offset by adjusting documents whose hash is below `cut` or equal to `filler`.
    """
    epochs = zeroifnull(rint(try_divide("target", "source_size")))
    surplus = epochs * col("source_size") - col("target")
    targets = targets.withColumns({"epochs": epochs, "surplus": surplus})
    gap = F.abs("surplus")
    cutoffs = targets.filter(gap > 0).select(
        "source", lit(0).cast("long").alias("cut"), gap.alias("gap")
    )
    range_bits = _DRAW_BITS
    for bucket_bits in _OPEN_BITS:
        cutoffs = ws.store(
            _refine_cutoffs(doc_sizes, cutoffs, range_bits, bucket_bits), "cuts"
        )
        range_bits = bucket_bits

    unselected = _join_sources(doc_sizes, cutoffs).filter(col("draw") >= col("cut"))
    candidates = unselected.groupBy("source", "gap", "draw").agg(
        F.sum("size").alias("size")
    )
    error = F.abs(col("gap") - col("size"))
    fillers = (
        candidates.filter(error < col("gap"))
        .groupBy("source")
        .agg(F.min(struct(error, "draw"))["draw"].alias("filler"))
    )
    plan = null_safe_join(targets, cutoffs.drop("gap"), ["source"], "left").fillna(
        {"cut": 0}
    )
    return null_safe_join(plan, fillers, ["source"], "left")


def _refine_cutoffs(
    doc_sizes: DataFrame, cutoffs: DataFrame, range_bits: int, bucket_bits: int
) -> DataFrame:
    """Advance each cutoff to the first bucket whose cumulative size exceeds the gap.

    The 2^`range_bits` hash values starting at the cutoff are split into buckets of 2^`bucket_bits`.
    """
    in_range = (col("draw") - col("cut")).between(0, 2**range_bits - 1)
    bucket_start = shiftleft(shiftright("draw", bucket_bits), bucket_bits)
    buckets = (
        _join_sources(doc_sizes, cutoffs)
        .filter(in_range)
        .groupBy("source", "gap", bucket_start.alias("cell"))
        .agg(F.sum("size").alias("size"))
    )
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    gap = col("gap")
    return (
        buckets.withColumn("gap", gap - (running_total - col("size")))
        .filter((gap >= 0) & (gap < col("size")))
        .select("source", col("cell").alias("cut"), "gap")
    )
