"""Select the small subset of suffixes that must be ranked to find every long repeat.

A window is `window_bytes` consecutive bytes of one document. Its anchor (minimizer) is the short
substring with the lowest hash, leftmost on ties, and its depth is the anchor's offset within the
window. Equal windows therefore have equal anchors at equal depths. Adjacent windows usually share
an anchor, and the bytes of such a run of windows form a segment.

A repeat between two positions is covered by its first window in each segment plus its last window
overall. These start or end exactly where the contexts of the two anchors diverge, and sorting the
anchor contexts yields all such depths. The windows at those depths therefore cover the same bytes
as the full set of repeated windows. They are only candidates: the ranking step checks whether they
actually repeat. Hashes are used only for selection, so a collision can add candidates but never
loses a match.

Identical segments cover each other with their first and last windows, and any one of them can
represent the group when matching other segments. Depths are computed only for that representative,
because their number grows with the number of occurrences of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_set,
    count,
    explode,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    when,
)

from tierlake.llm.common_prefixes import common_prefix_lengths
from tierlake.llm.groups import with_group_aggregates
from tierlake.llm.tables import KEY_COLUMNS, KEY_SCHEMA, Workspace, workspace
from tierlake.llm.tasks import Columns, select_batch_columns, map_texts
from tierlake.llm.words import pack_texts, mix64
from tierlake.operators.joins import UNBOUNDED_BYTES, lookup_join

# Each context starts with a header: the anchor hash plus one byte for the side (left or right).
_HEAD_BYTES = 9

# Hash windows in blocks of 2**_BLOCK_BITS so that the arrays fit in the CPU cache.
_BLOCK_BITS = 15
_MULTIPLIERS = mix64(np.arange(1, 33, dtype=np.uint64)) | 1


def _choose_anchor_length(window_bytes: int) -> int:
    """Return an anchor length that exceeds most common phrases but still yields long runs."""
    return 1 << (max(window_bytes // 3, 1).bit_length() - 1)


def _find_anchors(data: np.ndarray, window_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor position for each window of `data`, and the hash at each position."""
    anchor_bytes = _choose_anchor_length(window_bytes)
    hashes = data.astype(np.uint64)
    for power in range(anchor_bytes.bit_length() - 1):
        hashes = hashes[: -(2**power)] * _MULTIPLIERS[power] + hashes[2**power :]
    hashes *= _MULTIPLIERS[-1]

    position_mask = np.uint64(2**32 - 1)
    minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    num_covered = 1
    num_candidates = window_bytes - anchor_bytes + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    return (minimizers & position_mask).view(np.int64), hashes


def _find_window_runs(batch: pa.RecordBatch, window_bytes: int) -> Columns:
    """Return each run's `first` window offset, window `count`, `anchor` hash and anchor `depth`."""
    data, offsets = pack_texts(batch["text"])
    runs = [np.empty((3, 0), np.int64)]
    for block_start in range(0, len(data) - window_bytes + 1, 2**_BLOCK_BITS):
        positions, hashes = _find_anchors(
            data[block_start : block_start + 2**_BLOCK_BITS + window_bytes - 1],
            window_bytes,
        )
        starts = np.append(0, np.flatnonzero(positions[1:] != positions[:-1]) + 1)
        anchor_positions = positions[starts]
        runs.append(
            np.stack(
                [
                    starts + block_start,
                    anchor_positions + block_start,
                    hashes[anchor_positions].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(runs, axis=1)
    starts, anchor_positions, anchor_hashes = runs[:, np.diff(runs[1], prepend=-1) > 0]
    ends = np.append(starts, len(data) - window_bytes + 1)[1:]

    # Drop windows that extend outside the document containing their anchor.
    doc_indices = np.searchsorted(offsets, anchor_positions, "right") - 1
    starts = np.maximum(starts, offsets[doc_indices])
    ends = np.minimum(ends, offsets[doc_indices + 1] - window_bytes + 1)
    is_valid = starts < ends
    return select_batch_columns(batch, KEY_COLUMNS, doc_indices[is_valid]) | {
        "first": (starts - offsets[doc_indices])[is_valid],
        "count": (ends - starts)[is_valid],
        "depth": (anchor_positions - starts)[is_valid],
        "anchor": anchor_hashes[is_valid],
    }


def _skip_redundant_segments(
    starts: list[int], segments: list[bytes], window_bytes: int
) -> Iterator[int]:
    """Yield the indices of a document's segments, skipping those covered by identical neighbours.

    Repetitive text, such as a long line of dashes, produces the same segment at every byte.
    Keeping one per window length is enough.
    """
    last_kept = 0
    for index, segment in enumerate(segments):
        is_interior = (
            0 < index < len(segments) - 1
            and starts[index + 1] <= starts[last_kept] + window_bytes
        )
        if not (is_interior and segments[last_kept] == segment == segments[index + 1]):
            last_kept = index
            yield index


def _extract_segments(batch: pa.RecordBatch, window_bytes: int) -> Columns:
    """Extract the bytes of each run, plus the following byte, which may terminate a repeat."""
    runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
    starts, counts = (runs[name].to_numpy().tolist() for name in ("first", "count"))
    list_ends = np.cumsum(batch["runs"].value_lengths().to_numpy()).tolist()
    run_indices, segments = [], []
    for text, low, high in zip(
        batch["text"].cast(pa.large_binary()).to_pylist(), [0, *list_ends], list_ends
    ):
        doc_segments = [
            text[start : start + n + window_bytes]
            for start, n in zip(starts[low:high], counts[low:high])
        ]
        for index in _skip_redundant_segments(
            starts[low:high], doc_segments, window_bytes
        ):
            run_indices.append(low + index)
            segments.append(doc_segments[index])
    doc_indices = np.searchsorted(list_ends, run_indices, "right")
    run_columns = select_batch_columns(runs, runs.schema.names, np.array(run_indices))
    return (
        select_batch_columns(batch, KEY_COLUMNS, doc_indices)
        | run_columns
        | {"text": segments}
    )


def _find_shared_segments(
    texts_df: DataFrame, window_bytes: int, ws: Workspace
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Only their windows can repeat."""
    run_schema = f"{KEY_SCHEMA}, first int, count int, depth int, anchor long"
    with workspace(texts_df.sparkSession, "anchors") as temp_ws:
        runs_df = temp_ws.store(
            map_texts(
                texts_df, lambda b: _find_window_runs(b, window_bytes), run_schema
            ),
            "runs",
        )
        shared_df = with_group_aggregates(runs_df, "anchor", uses=count("*")).filter(
            "uses > 1"
        )
        sorted_runs = sort_array(
            collect_set(struct("first", "count", "depth", "anchor"))
        )
        doc_runs_df = ws.store(
            shared_df.groupBy(KEY_COLUMNS).agg(sorted_runs.alias("runs")), "shared_runs"
        )
    joined_df = lookup_join(
        texts_df, doc_runs_df, KEY_COLUMNS, lookup_bytes=UNBOUNDED_BYTES
    )
    segments_df = map_texts(
        joined_df,
        lambda b: _extract_segments(b, window_bytes),
        f"{run_schema}, text binary",
    )
    return ws.store(
        segments_df.withColumn("segment", monotonically_increasing_id()), "segments"
    )


def _extract_anchor_contexts(batch: pa.RecordBatch, window_bytes: int) -> Columns:
    """Build each anchor's left and right context: hash, side marker, then bytes read outward."""
    anchor_bytes = _choose_anchor_length(window_bytes)
    contexts = []
    for anchor, depth, segment in zip(
        *(batch[n].to_pylist() for n in ("anchor", "depth", "text"))
    ):
        prefix = anchor.to_bytes(_HEAD_BYTES - 1, "big", signed=True)
        contexts += [
            prefix + b"<" + segment[:depth][::-1],
            prefix + b">" + segment[depth + anchor_bytes :],
        ]
    row_indices, sides = np.divmod(np.arange(len(contexts)), 2)
    return select_batch_columns(batch, ["segment"], row_indices) | {
        "is_left": sides == 0,
        "text": contexts,
    }


def _extract_windows(
    segments_df: DataFrame, depths: Column, window_bytes: int
) -> DataFrame:
    """Return each segment's windows whose anchor lies at one of the distinct `depths`."""
    window_offset = col("depth") - col("wanted")
    return (
        segments_df.withColumn("wanted", explode(depths))
        .filter(window_offset.between(0, col("count") - 1))
        .select(
            *KEY_COLUMNS,
            (col("first") + window_offset).alias("start"),
            substring("text", window_offset + 1, window_bytes).alias("window"),
        )
    )


def sample_windows(texts_df: DataFrame, window_bytes: int, ws: Workspace) -> DataFrame:
    """Return candidate windows: document key, `start`, `window` bytes and a unique `suffix` id.

    `texts_df` must have the `KEY_COLUMNS` and `text`. The candidates that equal another candidate
    cover exactly the same bytes as the full set of repeated windows.
    """
    with workspace(texts_df.sparkSession, "segments") as temp_ws:
        segments_df = _find_shared_segments(texts_df, window_bytes, temp_ws)
        distinct_df = temp_ws.store(
            segments_df.dropDuplicates(["text", "count"]), "different_segments"
        )
        contexts_df = map_texts(
            distinct_df.select("segment", "anchor", "depth", "text"),
            lambda batch: _extract_anchor_contexts(batch, window_bytes),
            "segment long, is_left boolean, text binary",
        )
        match_bytes = col("shared") - _HEAD_BYTES
        depth = when(col("is_left"), match_bytes).otherwise(
            window_bytes - _choose_anchor_length(window_bytes) - match_bytes
        )
        depths_df = common_prefix_lengths(contexts_df, _HEAD_BYTES, temp_ws).groupBy(
            "segment"
        )
        depths_df = depths_df.agg(collect_set(depth).alias("depths"))

        boundary_depths = array_distinct(
            array("depth", col("depth") + window_bytes - length("text"))
        )
        representatives_df = distinct_df.join(depths_df.hint("merge"), "segment")
        windows_df = _extract_windows(segments_df, boundary_depths, window_bytes).union(
            _extract_windows(
                representatives_df,
                array_except("depths", boundary_depths),
                window_bytes,
            )
        )
        return ws.store(
            windows_df.withColumn("suffix", monotonically_increasing_id()), "windows"
        )
