"""Corpus jobs as functions of `(spark, data_dir)`, with equivalent DuckDB SQL where possible.

`data_dir` holds the tables `documents`, `labels`, `benchmark` and `pages` as `NAME.parquet`.
Texts, spans and token lists are reported as digests, which makes two runs easy to compare.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from tierlake.llm.contamination import find_contamination
from tierlake.llm.exact_duplicates import mark_exact_duplicates
from tierlake.llm.language import LanguageModel
from tierlake.llm.mixing import SourceMixer, assign_cyclic_weights
from tierlake.llm.near_duplicates import cluster_near_duplicates
from tierlake.llm.repeated_passages import remove_repeated_passages
from tierlake.llm.tables import read_table, materialize
from tierlake.llm.tasks import Columns, select_batch_columns, map_partitions
from tierlake.llm.token_store import TokenStore
from tierlake.llm.toxicity import ToxicityModel
from tierlake.llm.warc import WebArchive
from tierlake.session import make_scratch_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def held_out() -> Column:
    """Flag the 20% of documents that are held out from model training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the standard tokenizer in `directory` (default: $TOKENIZER_DIR)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}"
        )
    return os.path.join(directory, TOKENIZER_FILENAME)


def token_checksums(store: TokenStore) -> DataFrame:
    """Return each document's position and the CRC-32 of its token ids as little-endian int32."""
    metadata_columns = ["doc_id", "start", "n_tokens"]

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["token_ids"].values.to_numpy().astype("<i4", copy=False)
            bounds = pairwise(batch["token_ids"].offsets.to_numpy().tolist())
            checksums = [zlib.crc32(ids[start:end]) for start, end in bounds]
            yield select_batch_columns(batch, metadata_columns) | {
                "ids_crc32": checksums
            }

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return materialize(
        map_partitions(store.read(), compute_checksums, schema), "token_checksums"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read them back and return their checksums."""
    store = TokenStore(spark, make_scratch_path(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), get_tokenizer_path())
    return token_checksums(store)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and summarize the result per document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split of the labels."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = ToxicityModel.fit(docs_df, labels_df.filter(~held_out())).score(docs_df)
    return scores_df.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(col("offending"), "start", "end").alias("offending_sentences"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using exemplars from the training split."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = LanguageModel.fit(docs_df.filter(~held_out())).identify(docs_df)
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", "score", "bits_per_byte"
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT doc_id, NULL AS item_id, true AS is_doc, text FROM documents
        UNION ALL SELECT NULL, item_id, false, text FROM benchmark),
    split AS (
        SELECT * EXCLUDE (text), regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts),
    windows AS (
        SELECT item_id, least(len(words), 10) AS width, unnest(
            [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
        ) AS phrase
        FROM split WHERE NOT is_doc AND len(words) > 0),
    stretches AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word, unnest(
            [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
        ) AS phrase
        FROM split JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width WHERE is_doc),
    hits AS (
        SELECT doc_id, item_id::varchar AS item,
            unnest(range(first_word, first_word + width)) AS word
        FROM stretches JOIN windows USING (phrase, width)),
    totals AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
        totals.n_hit IS NOT NULL AS contaminated
    FROM split LEFT JOIN totals USING (doc_id) WHERE is_doc"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a similarity of at least 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


EXACT_DUPLICATES_SQL = """
    WITH digests AS (
        SELECT doc_id, sha256(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ) AS text_sha256
        FROM documents)
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = max(doc_id) OVER equal AS kept, text_sha256
    FROM digests WINDOW equal AS (PARTITION BY text_sha256)"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the id of the copy to keep and the size of its duplicate group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    decided AS (
        SELECT *, CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM decided"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, then read the records back through its index."""
    archive = WebArchive(spark, make_scratch_path(spark, "web_archive"))
    archive.write(read_table(spark, data_dir, "pages"))
    records_df = archive.read()
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix as large as the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    return SourceMixer(docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)).counts()
