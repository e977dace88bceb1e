from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import to_multiset, make_df
from tierlake.llm.queries import get_tokenizer_path
from tierlake.llm.tables import read_table, materialize
from tierlake.llm.token_store import TokenStore

BENCHMARK_TEXT = generate_text("item", 30, "cc")
CLEAN_DOCS = [
    (n, generate_text(n, 60, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["aa", "cc"] * 20)
]
UNKNOWN_LANGUAGE_DOCS = [(100, "12 34 ...", "aa", "s0"), (101, "語言語言", None, "s0")]
DUPLICATE_DOCS = [
    (110, CLEAN_DOCS[0][1], "aa", "s1"),
    (111, CLEAN_DOCS[1][1] + " que", "cc", None),
]
CONTAMINATED_DOCS = [
    (120, f"{generate_text('leak', 60, 'cc')} {BENCHMARK_TEXT}", "cc", "s2")
]


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    edge_cases = [row for row in edge_case_rows() if row[0] not in (9004, 9005)]
    data_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + edge_cases,
    )
    docs = read_table(spark, data_dir, "documents")
    dropped_ids_by_stage = [
        [100, 101, 9000, 9001, 9002, None],
        [110, 111, 9006],
        [120],
        None,
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes and set(to_multiset(result)) <= set(
            to_multiset(docs)
        )
        assert dropped_ids is None or ids(docs) - ids(result) == Counter(dropped_ids)
        docs = result
    assert max(ids(docs).values()) >= 3

    output = str(tmp_path / "tokens")
    assert ids(corpus_pipeline.write_tokens(spark, docs, data_dir, output)) == ids(docs)
    decode = Tokenizer.from_file(get_tokenizer_path()).decode
    rows = TokenStore(spark, output).read().collect()
    decoded = ((row.doc_id, decode(row.token_ids[:-1])) for row in rows)
    assert to_multiset(decoded) == to_multiset(docs.select("doc_id", "text"))


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS[:1]], ids=["empty", "single"])
def test_end_to_end_on_empty_and_single_row_input(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert result.select("doc_id", "start").collect() == [(0, 0)] * len(rows)
