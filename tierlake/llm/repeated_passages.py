"""Exact substring deduplication: remove long repeated passages using a corpus suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    sort_array,
    when,
)

from tierlake.llm.suffix_ranks import rank_repeated_suffixes
from tierlake.llm.suffix_sample import sample_windows
from tierlake.llm.tables import KEY_COLUMNS, select_key_and_text, materialize, workspace
from tierlake.llm.tasks import Columns, select_batch_columns, map_texts
from tierlake.operators.joins import lookup_join, measure_bytes

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _merge_windows(windows_df: DataFrame, window_bytes: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into maximal byte spans."""
    window_spec = Window.partitionBy(KEY_COLUMNS).orderBy("start")
    start = col("start")
    is_span_start = coalesce(
        start > lag(start).over(window_spec) + window_bytes, lit(True)
    )
    is_span_end = coalesce(
        lead(start).over(window_spec) > start + window_bytes, lit(True)
    )
    bounds_df = windows_df.select(
        *KEY_COLUMNS,
        when(is_span_start, start).alias("start"),
        when(is_span_end, start + window_bytes).alias("end"),
    )
    agg_exprs = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    return (
        bounds_df.groupBy(KEY_COLUMNS)
        .agg(*agg_exprs)
        .select(*KEY_COLUMNS, arrays_zip("start", "end").alias("spans"))
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    kept_texts = []
    for text, spans in zip(texts, batch["spans"].to_pylist()):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        kept_texts.append(b"".join(text[start:end] for start, end in zip(starts, ends)))
    sizes = np.array([len(text) for text in texts])
    return select_batch_columns(batch, ["doc_id", "spans"]) | {
        "n_bytes": sizes,
        "kept": kept_texts,
    }


def remove_repeated_passages(
    docs_df: DataFrame, min_bytes: int = 400, seed_bytes: int = 100
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each input row.

    A UTF-8 byte is removed if it lies in a substring of `min_bytes` bytes that also occurs at any
    other position, in the same document or another, overlapping or not. Every occurrence is
    removed, and matches never cross document boundaries. Spans are maximal, with exclusive ends.
    They may split a multi-byte character, so use `make_valid_utf8` to convert `kept` to text.

    Suffixes that can start, extend or end a repeat are ranked by prefix doubling, from
    `seed_bytes` up to `min_bytes`. The result is exact for any `seed_bytes`.

    Null text is treated as empty, and long texts are not truncated. Every row counts as a
    document, even if its id is null or duplicated, so duplicate rows match each other. Other
    columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1 or seed_bytes < 1:
        raise ValueError("Passages and seeds are at least one byte long")
    texts_df = select_key_and_text(docs_df)
    with workspace(docs_df.sparkSession, "passages") as ws:
        windows_df = sample_windows(texts_df, min_bytes, ws)
        ranks_df = rank_repeated_suffixes(windows_df, min_bytes, seed_bytes, ws)
        repeated_df = windows_df.drop("window").join(
            ranks_df.hint("merge"), "suffix", "left_semi"
        )
        spans_df = materialize(_merge_windows(repeated_df, min_bytes), "repeated_spans")
    joined_df = lookup_join(
        texts_df, spans_df, KEY_COLUMNS, "left", measure_bytes(spans_df)
    )
    joined_df = joined_df.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    return map_texts(
        joined_df,
        _remove_spans,
        f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
    )
