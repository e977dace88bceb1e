"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark window is represented as a set of word shingles and their offsets. A document span
that meets the containment threshold must include at least one of the window's rarest shingles,
known as its prefix (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins",
2006). Only prefix shingles are joined. Candidates are then filtered by length and position, and
verified word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tierlake.llm.tables import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_key_and_text,
    filter_by_keys,
    materialize,
    text_or_empty,
    workspace,
)
from tierlake.llm.tasks import (
    Columns,
    select_batch_columns,
    build_list_array,
    map_texts,
)
from tierlake.llm.words import TokenizedTexts, tokenize
from tierlake.operators.joins import lookup_join, measure_bytes

SHINGLE_WORDS = 3

# The Bloom filter has at most 2^22 64-bit cells (32 MiB). Each shingle sets four bits in one cell.
_MAX_CELL_BITS = 22
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class _BloomFilter:
    """A size-bounded Bloom filter that drops most non-matching shingles before a join."""

    cells: Broadcast
    widths: Sequence[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _BloomFilter:
        count, widths = shingles.agg(
            F.count("*"), collect_set(least("width", lit(SHINGLE_WORDS)))
        ).first()
        cells = np.zeros(2 ** min(count.bit_length() + 1, _MAX_CELL_BITS), np.uint64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int((shingle >>> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        cell_index = col("shingle").bitwiseAND(len(cells) - 1).alias("cell")
        cell_masks = (
            shingles.groupBy(cell_index)
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(
            shingles.sparkSession.sparkContext.broadcast(cells),
            widths or [SHINGLE_WORDS],
        )

    def passing(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each shingle that may match, in text order."""
        start_indices, hashes = _hash_shingles(tokens, self.widths)
        cells = self.cells.value
        for shift in _BIT_SHIFTS:
            cell = cells[hashes.view(np.int64) & (len(cells) - 1)]
            matches = np.flatnonzero((cell >> ((hashes >> shift) & 63)) & 1 == 1)
            start_indices = start_indices[matches]
            hashes = hashes[matches]
        order = np.argsort(start_indices)
        return start_indices[order], hashes[order].view(np.int64)


def _hash_shingles(
    tokens: TokenizedTexts, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    start_indices, hashes = zip(*map(tokens.shingles, widths))
    return np.concatenate(start_indices), np.concatenate(hashes)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each benchmark item's distinct sliding windows as space-separated words."""
    items = benchmark.select("item_id", tokenize(text_or_empty()).alias("words"))
    num_windows = greatest(size("words") - window_words + 1, lit(1))
    windows = transform(
        sequence(lit(1), num_windows),
        lambda start: array_join(F.slice("words", start, window_words), " "),
    )
    return (
        items.select("item_id", explode(windows).alias("text"))
        .filter("text != ''")
        .distinct()
    )


def _hash_window_shingles(batch: pa.RecordBatch) -> Columns:
    tokens = TokenizedTexts(batch["text"])
    shingle_widths = np.minimum(tokens.counts, SHINGLE_WORDS)[tokens.texts]
    start_indices, hashes = [], []
    for width in range(1, SHINGLE_WORDS + 1):
        indices, shingle_hashes = tokens.shingles(width)
        start_indices.append(indices[shingle_widths[indices] == width])
        hashes.append(shingle_hashes[shingle_widths[indices] == width])
    start_indices = np.concatenate(start_indices)
    window_indices = tokens.texts[start_indices]
    return select_batch_columns(batch, ["text"], window_indices) | {
        "width": tokens.counts[window_indices],
        "offset": start_indices - tokens.firsts[window_indices],
        "shingle": np.concatenate(hashes).view(np.int64),
    }


def _shingle_count() -> Column:
    return greatest(col("width") - SHINGLE_WORDS + 1, lit(1))


def _select_prefix_shingles(
    texts: DataFrame, shingles: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain one of them."""
    bloom_filter = _BloomFilter.of(shingles)

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(
            bloom_filter.passing(TokenizedTexts(batch["text"]))[1], return_counts=True
        )
        return {"shingle": hashes, "uses": counts}

    frequencies = map_texts(
        texts.select("text"), count_shingles, "shingle long, uses long"
    )
    frequencies = frequencies.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    rarest_first = Window.partitionBy("text").orderBy(asc_nulls_first("uses"), "offset")
    suffix_length = _shingle_count() - row_number().over(rarest_first) + 1
    return (
        lookup_join(shingles, frequencies, ["shingle"], "left")
        .withColumn("reachable", suffix_length / _shingle_count())
        .filter((col("reachable") >= containment) & col("uses").isNotNull())
        .select(shingles.columns)
    )


def _build_probes(
    texts: DataFrame, bloom_filter: _BloomFilter, context_words: int
) -> DataFrame:
    """Return each document's word count and candidate prefix shingles.

    Each candidate includes up to `context_words` words on either side of its first word.
    """

    def extract_probes(batch: pa.RecordBatch) -> Columns:
        tokens = TokenizedTexts(batch["text"])
        start_indices, hashes = bloom_filter.passing(tokens)
        doc_indices = tokens.texts[start_indices]
        starts = tokens.starts[
            np.maximum(start_indices - context_words, tokens.firsts[doc_indices])
        ]
        ends = tokens.ends[
            np.minimum(
                start_indices + context_words, tokens.firsts[doc_indices + 1] - 1
            )
        ]
        contexts = [
            tokens.folded[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        probes = build_list_array(
            np.bincount(doc_indices, minlength=batch.num_rows),
            shingle=hashes,
            position=(start_indices - tokens.firsts[doc_indices]).astype(np.int32),
            around=pa.array(contexts, pa.string()),
        )
        return select_batch_columns(batch, KEY_COLUMNS) | {
            "n_words": tokens.counts,
            "probes": probes,
        }

    probes_type = "array<struct<shingle: long, position: int, around: string>>"
    return map_texts(
        texts, extract_probes, f"{KEY_SCHEMA}, n_words long, probes {probes_type}"
    )


def _find_window_matches(
    probes: DataFrame, prefixes: DataFrame, context_words: int, containment: float
) -> DataFrame:
    """Return the document, window and start position of each verified match."""
    exploded = probes.select(*KEY_COLUMNS, "n_words", inline("probes"))
    candidates = lookup_join(
        exploded, prefixes, ["shingle"], lookup_bytes=measure_bytes(prefixes)
    )
    start = col("position") - col("offset")
    width = col("width")
    in_bounds = (start >= 0) & (start + width <= col("n_words"))

    context_offset = least("position", lit(context_words)) - col("offset")
    span_words = F.slice(split("around", " +"), context_offset + 1, width)
    word_matches = zip_with(span_words, split("text", " "), lambda a, b: a == b)
    matched_shingles = F.filter(
        sequence(lit(1), _shingle_count()),
        lambda i: array_min(F.slice("agrees", i, SHINGLE_WORDS)),
    )
    return (
        candidates.withColumn("agrees", when(in_bounds, word_matches))
        .filter(in_bounds & (size(matched_shingles) / _shingle_count() >= containment))
        .select(*KEY_COLUMNS, "text", start.alias("start"), "width")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Find benchmark passages in each document.

    Returns one row per input row: `doc_id`, `text_hash`, `n_words`, `hit_words` and `item_ids`.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the
    entire item if it is shorter. It matches a document span of the same length if at least a
    `containment` fraction of its three-word shingles appear at the same offsets; 1 requires every
    word to match. `hit_words` holds the zero-based positions of all words in matching spans, and
    `item_ids` holds the matched benchmark items. Both are sorted.

    Null and empty texts have no words in either input, and long texts are not truncated. An item
    with a null id contributes to `hit_words` but not to `item_ids`. Duplicate items count once,
    and a window shared by several items reports all of them. Rows with null or duplicate ids get
    the result for their own text. Other columns are ignored. Empty `docs` returns no rows, and an
    empty `benchmark` produces no matches.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "A window needs a word, and containment lies above 0 and up to 1"
        )
    texts = select_key_and_text(docs)
    context_words = window_words - 1
    with workspace(docs.sparkSession, "contamination") as ws:
        windows = ws.store(_build_benchmark_windows(benchmark, window_words), "windows")
        schema = "text string, width int, offset int, shingle long"
        shingles = map_texts(
            windows.select("text").distinct(), _hash_window_shingles, schema
        )
        shingles = ws.store(shingles, "shingles")
        prefixes = ws.store(
            _select_prefix_shingles(texts, shingles, containment), "prefixes"
        )
        probes = ws.store(
            _build_probes(texts, _BloomFilter.of(prefixes), context_words), "probes"
        )

        matches = _find_window_matches(probes, prefixes, context_words, containment)
        matches = lookup_join(
            matches, windows, ["text"], lookup_bytes=measure_bytes(windows)
        )
        hit_positions = transform(
            collect_set(struct("start", "width")),
            lambda span: sequence(span["start"], span["start"] + span["width"] - 1),
        )
        hits = matches.groupBy(KEY_COLUMNS).agg(
            sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        array_cols = (
            coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
        )
        result = lookup_join(probes.drop("probes"), hits, KEY_COLUMNS, "left")
        return materialize(
            result.select(*KEY_COLUMNS, "n_words", *array_cols), "contamination"
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving all columns."""
    contamination = find_contamination(docs, benchmark, **options)
    return filter_by_keys(
        docs, contamination.filter(size("hit_words") > 0), "left_anti"
    )
