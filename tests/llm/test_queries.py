"""Tests for the predefined queries, run against the sample corpus."""

from __future__ import annotations

import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import test_near_duplicates, test_repeated_passages
from tests.llm.support import sha256
from tests.support import to_multiset
from tierlake.llm import queries

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(small_dir):
    return list(column(small_dir, "documents", "text").items())


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
        result = query(spark, small_dir)
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result.columns == expected.columns
        assert to_multiset(result) == to_multiset(expected.fetchall())


def test_token_checksums(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    offset = 0
    expected = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert to_multiset(queries.stored_tokens(spark, small_dir)) == to_multiset(expected)


def test_repeated_passage_digests(spark, small_dir, texts):
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in test_repeated_passages.brute_force_remove_passages(
            texts, 400
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )


def test_near_duplicate_clusters(spark, small_dir, texts):
    expected = test_near_duplicates.brute_force_clusters(texts)
    assert to_multiset(queries.near_duplicates(spark, small_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "accuracy"),
    [
        (queries.language_predictions, "documents", "lang", "lang_pred", 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.92),
    ],
)
def test_held_out_accuracy(spark, medium_dir, query, table, truth, guess, accuracy):
    rows = query(spark, medium_dir).collect()
    labels = column(medium_dir, table, truth)
    assert sorted(row.doc_id for row in rows) == list(
        column(medium_dir, "documents", "text")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [
        row[guess] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) / len(correct) >= accuracy


def test_source_mix_is_within_tolerance_of_targets(spark, medium_dir):
    by_source = queries.source_mix(spark, medium_dir).groupBy(
        "source", "source_size", "target"
    )
    _, sizes, targets, sampled_sizes = zip(*by_source.sum("taken").collect())
    assert sum(targets) == pytest.approx(sum(sizes)) and sampled_sizes == pytest.approx(
        targets, rel=0.05
    )
