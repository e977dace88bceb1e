"""Compute the longest common prefix (LCP) lengths between each string and all others in a table.

In sorted order, the LCP of two strings is the minimum LCP of the adjacent pairs between them. Each
string's set of LCP lengths, stored as an integer bitmask, can therefore be derived from its
neighbors in one forward and one backward pass. The strings are range-partitioned, so duplicates
may span any number of tasks. The first and last string of each partition are used to propagate
the passes across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from tierlake.llm.tables import Workspace
from tierlake.llm.tasks import Columns, select_batch_columns, map_partitions

_UNLIMITED = 2**31 - 1
_RANGE_RESULT_SCHEMA = (
    "range int, lengths binary, with_first int, with_last int, text binary"
)


def _common_prefix_length(a: bytes, b: bytes) -> int:
    min_length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:min_length], "big") ^ int.from_bytes(
        b[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def _mask_lengths_below(lengths: int, limit: int) -> int:
    return lengths if lengths.bit_length() <= limit else lengths & ((1 << limit) - 1)


def _propagate_lengths(lengths: int, shared: int) -> int:
    """Propagate a string's LCP bitmask to a neighbor with a common prefix of `shared` bytes."""
    return _mask_lengths_below(lengths, shared) | 1 << shared


def _compute_range_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute each string's partition-local LCP bitmask and its LCP with both boundary strings."""
    payload_batches, adjacent_lcps, boundary_texts = [], [], []
    for batch in batches:
        texts = batch["text"].to_pylist()
        adjacent_lcps += (
            _common_prefix_length(a, b) for a, b in pairwise(boundary_texts[1:] + texts)
        )
        boundary_texts = [(boundary_texts or texts)[0], texts[-1]]
        payload_batches.append(
            batch.drop_columns("text").take(np.arange(batch.num_rows))
        )
    forward_masks = accumulate(adjacent_lcps, _propagate_lengths, initial=0)
    backward_masks = reversed(
        list(accumulate(reversed(adjacent_lcps), _propagate_lengths, initial=0))
    )
    lcp_with_first = np.minimum.accumulate([_UNLIMITED, *adjacent_lcps])
    lcp_with_last = np.minimum.accumulate([_UNLIMITED, *reversed(adjacent_lcps)])[::-1]
    boundary_text_by_idx = dict(zip((0, len(adjacent_lcps)), boundary_texts))
    offset = 0
    for batch in payload_batches:
        row_indices = range(offset, offset := offset + batch.num_rows)
        masks = (next(forward_masks) | next(backward_masks) for _ in row_indices)
        yield select_batch_columns(batch, batch.schema.names) | {
            "range": np.full(len(row_indices), TaskContext.get().partitionId()),
            "lengths": [
                mask.to_bytes(mask.bit_length() // 8 + 1, "big") for mask in masks
            ],
            "with_first": lcp_with_first[row_indices.start : row_indices.stop],
            "with_last": lcp_with_last[row_indices.start : row_indices.stop],
            "text": list(map(boundary_text_by_idx.get, row_indices)),
        }


def _compute_carry_in_lengths(boundaries: Sequence[tuple[Row, Row]]) -> dict[int, int]:
    """Map each partition ID to its entry row's LCP bitmask against all earlier-listed partitions."""
    carry_in = {entry_row["range"]: 0 for entry_row, _ in boundaries}
    for (entry_row, exit_row), (next_entry_row, _) in pairwise(boundaries):
        carried_mask = _mask_lengths_below(
            carry_in[entry_row["range"]],
            _common_prefix_length(entry_row.text, exit_row.text) + 1,
        )
        exit_mask = int.from_bytes(exit_row.lengths, "big") | carried_mask
        carry_in[next_entry_row["range"]] = _propagate_lengths(
            exit_mask, _common_prefix_length(exit_row.text, next_entry_row.text)
        )
    return carry_in


def common_prefix_lengths(
    df: DataFrame, min_length: int, workspace: Workspace
) -> DataFrame:
    """Explode each row into one row per distinct LCP length of at least `min_length`.

    The output drops the binary `text` column and adds `shared`, the length in bytes of the longest
    common prefix between the row's text and another row's text.
    """
    payload_df = df.drop("text")
    payload_cols = payload_df.columns
    payload_schema = payload_df.schema.toNullable().toDDL()
    sorted_df = df.repartitionByRange("text", *payload_cols).sortWithinPartitions(
        "text"
    )
    local_lcp_df = workspace.store(
        map_partitions(
            sorted_df,
            _compute_range_lengths,
            f"{payload_schema}, {_RANGE_RESULT_SCHEMA}",
        ),
        "prefixes",
    )

    boundary_rows = sorted(
        local_lcp_df.dropna(subset="text").collect(),
        key=itemgetter("range", "with_last"),
    )
    rows_by_partition = (
        list(rows) for _, rows in groupby(boundary_rows, itemgetter("range"))
    )
    boundaries = [(rows[0], rows[-1]) for rows in rows_by_partition]
    carry_in = _compute_carry_in_lengths(boundaries), _compute_carry_in_lengths(
        [pair[::-1] for pair in reversed(boundaries)]
    )
    carry_in = df.sparkSession.sparkContext.broadcast(carry_in)

    def explode_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        forward_carry, backward_carry = carry_in.value
        for batch in batches:
            row_indices, lcp_lengths = [], []
            columns = batch.drop_columns(payload_cols).to_pydict().values()
            for row_idx, (
                partition_id,
                local_mask,
                lcp_with_first,
                lcp_with_last,
            ) in enumerate(zip(*columns)):
                mask = int.from_bytes(local_mask, "big")
                mask |= _mask_lengths_below(
                    forward_carry[partition_id], lcp_with_first
                ) | _mask_lengths_below(backward_carry[partition_id], lcp_with_last)
                while mask >> min_length:
                    row_indices.append(row_idx)
                    lcp_lengths.append(mask.bit_length() - 1)
                    mask ^= 1 << lcp_lengths[-1]
            yield select_batch_columns(
                batch, payload_cols, np.array(row_indices, np.int64)
            ) | {"shared": lcp_lengths}

    return map_partitions(
        local_lcp_df.drop("text"), explode_lengths, f"{payload_schema}, shared int"
    )
