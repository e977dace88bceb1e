from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tests.llm.support import documents, edge_case_rows, split_words
from tests.support import to_multiset
from tierlake.llm.groups import find_heavy_hitters, with_group_aggregates
from tierlake.llm.tasks import iter_slices
from tierlake.llm.words import TokenizedTexts, tokenize

TEXTS = st.lists(
    st.none() | st.text("aAbZ09 _.\né\x00\U0001f600", max_size=40), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert [
        tokenized.folded[a:b].decode() for a, b in zip(tokenized.starts, tokenized.ends)
    ] == all_words
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )
    assert len(tokenized.shingles(3)[0]) == sum(
        max(len(words) - 2, 0) for words in expected
    )


def test_slices_cover_all_rows_and_split_after_long_texts():
    texts = pa.array(["a" * 30, None, "b" * 500, "", "c" * 60, "d" * 60])
    assert [(part.start, part.stop) for part in iter_slices(texts, 100)] == [
        (0, 3),
        (3, 6),
    ]


def test_tokenize_column_matches_reference_implementation(spark):
    result_df = (
        documents(spark, edge_case_rows())
        .fillna({"text": ""})
        .select(tokenize(col("text")))
    )
    assert to_multiset(result_df) == to_multiset(
        (split_words(text),) for _, text in edge_case_rows()
    )


def test_group_aggregates_are_exact_for_skewed_and_regular_keys(spark):
    key = when(col("id") % 3 == 0, -(2**63)).otherwise(col("id") % 5000)
    df = spark.range(30_000).withColumn("key", key)
    assert find_heavy_hitters(df, "key", counters=64) == [-(2**63)]
    result_df = with_group_aggregates(df, "key", n=count("*"), low=F.min("id"))
    expected_df = df.join(df.groupBy("key").agg(count("*"), F.min("id")), "key")
    assert to_multiset(result_df.select("key", "id", "n", "low")) == to_multiset(
        expected_df
    )
