"""Build a sparse suffix array by distributed prefix doubling (Manber and Myers, 1993).

Positions are first ranked by a short prefix. Each round then doubles the prefix length by sorting
on the ranks of the prefix's two halves. A position whose rank has become unique cannot be part of
a repeat and is dropped from later rounds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    posexplode,
    shiftright,
    substring,
    when,
)

from tierlake.llm.tables import Workspace
from tierlake.llm.tasks import Columns, select_batch_columns, map_partitions

# A rank holds the partition id in its high bits and the partition-local rank in this many low bits.
_LOCAL_BITS = 36


def _equals_next(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    masks = (pc.equal(batch[key][:-1], batch[key][1:]) for key in keys)
    return np.logical_and.reduce(
        [mask.to_numpy(zero_copy_only=False) for mask in masks]
    )


def _rank_partition(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Columns]:
    """Dense-rank a sorted partition and yield its tied rows plus its first and last row.

    The key columns are null except in those two boundary rows.
    """
    rank = TaskContext.get().partitionId() << _LOCAL_BITS
    is_first, ties_prev_batch = True, False
    for batch, next_batch in pairwise(chain(batches, [None])):
        is_last = next_batch is None
        ties_next_batch = not is_last and all(
            batch[key][-1] == next_batch[key][0] for key in keys
        )
        equals_prev = np.concatenate(
            [[ties_prev_batch], _equals_next(batch, keys), [ties_next_batch]]
        )
        ranks = rank + np.cumsum(~equals_prev[:-1])
        is_tied = equals_prev[:-1] | equals_prev[1:]
        is_boundary = np.zeros(batch.num_rows, bool)
        is_boundary[0] = is_first
        is_boundary[-1] |= is_last
        indices = np.flatnonzero(is_tied | is_boundary)
        yield {
            **select_batch_columns(batch, ["suffix", "slot"], indices),
            **select_batch_columns(
                batch, keys, pa.array(indices, mask=~is_boundary[indices])
            ),
            "rank": ranks[indices],
            "is_tied": is_tied[indices],
        }
        rank = ranks[-1]
        is_first = False
        ties_prev_batch = ties_next_batch


def _rank_tied_rows(df: DataFrame, keys: Sequence[str], ws: Workspace) -> DataFrame:
    """Return the rows that tie with another on `keys`, with a `rank` in key order.

    A large tie group can span any number of range partitions, which avoids skew. The first and
    last row of each partition identify the groups that were split, and a broadcast lookup table
    with at most that many rows reconciles their ranks.
    """
    sorted_df = df.repartitionByRange(*keys, "suffix").sortWithinPartitions(*keys)
    schema = df.select("suffix", "slot", *keys).schema.toNullable().toDDL()
    ranked_df = map_partitions(
        sorted_df,
        lambda batches: _rank_partition(batches, keys),
        f"{schema}, rank long, is_tied boolean",
    )
    ranked_df = ws.store(ranked_df, "ranks")

    ranks_by_key = defaultdict(set)
    for rank, *key in (
        ranked_df.filter(col(keys[0]).isNotNull()).select("rank", *keys).collect()
    ):
        ranks_by_key[tuple(key)].add(rank)
    corrections = [
        (rank, min(ranks))
        for ranks in ranks_by_key.values()
        if len(ranks) > 1
        for rank in ranks
    ]
    corrections_table = pa.table(
        list(np.array(corrections, np.int64).reshape(-1, 2).T), ["rank", "mended"]
    )
    return (
        ranked_df.join(
            broadcast(df.sparkSession.createDataFrame(corrections_table)),
            "rank",
            "left",
        )
        .filter(col("is_tied") | col("mended").isNotNull())
        .select("suffix", "slot", coalesce("mended", "rank").alias("rank"))
    )


def rank_repeated_suffixes(
    suffixes_df: DataFrame, prefix_bytes: int, seed_bytes: int, ws: Workspace
) -> DataFrame:
    """Return `suffix` and `rank` for suffixes that share their first `prefix_bytes` with another.

    Each input row has a unique id in `suffix` and that prefix in `window`. Ranks follow
    lexicographic byte order. Only the first sort compares text, at most `seed_bytes` of it, and
    only the positions needed by later rounds are ranked: `slot` indexes them within their suffix.
    """
    # The halves of an odd-length prefix overlap by one byte.
    offsets, num_rounds = [0], 0
    while prefix_bytes > seed_bytes:
        step, prefix_bytes = prefix_bytes // 2, prefix_bytes - prefix_bytes // 2
        offsets = [offset + shift for offset in offsets for shift in (0, step)]
        num_rounds += 1

    seeds = array(
        *(substring("window", offset + 1, prefix_bytes) for offset in offsets)
    )
    ranks_df = _rank_tied_rows(
        suffixes_df.select("suffix", posexplode(seeds).alias("slot", "seed")),
        ["seed"],
        ws,
    )
    for _ in range(num_rounds):
        half_ranks = (
            F.max(when(col("slot") % 2 == parity, col("rank"))).alias(name)
            for parity, name in enumerate(["here", "ahead"])
        )
        pairs_df = ranks_df.groupBy("suffix", shiftright("slot", 1).alias("pair")).agg(
            *half_ranks
        )
        pairs_df = pairs_df.withColumnRenamed("pair", "slot").dropna()
        ranks_df = _rank_tied_rows(pairs_df, ["here", "ahead"], ws)
    return ranks_df.drop("slot")
