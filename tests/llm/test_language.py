from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import SYLLABLES, documents, edge_case_rows, generate_text
from tests.support import to_multiset
from tierlake.llm.language import (
    PIECE_BYTES,
    LanguageModel,
    normalise_texts,
    phrase_counts,
)


def count_greedy_phrases(text, exemplar):
    count = 0
    for start in range(0, len(text), PIECE_BYTES):
        chunk = text[start : start + PIECE_BYTES]
        while chunk:
            length = 1
            while length < len(chunk) and chunk[: length + 1] in exemplar:
                length += 1
            chunk, count = chunk[length:], count + 1
    return count


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc é", max_size=60), min_size=1), st.text("ab ", min_size=1))
def test_automaton_phrase_counts_match_greedy_search(texts, exemplar):
    texts, exemplar = [text.encode() * 9 for text in texts], exemplar.encode()
    expected = [count_greedy_phrases(text, exemplar) for text in texts]
    assert phrase_counts(texts, [exemplar])[0].tolist() == expected


def test_normalisation_is_independent_of_adjacent_rows():
    texts = pa.array(["École,  42 DEUX. ", " b", "", None, "\x00"])
    assert normalise_texts(texts) == ["école deux ".encode(), b" b", b"", b"", b" "]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["aa"] * 90 + ["bb", "cc"] * 9)
    ]
    rows += [
        (None, generate_text(0, 20), "aa"),
        (200, None, "dd"),
        (201, "123", "dd"),
        (202, "zz", "ee"),
    ]
    return LanguageModel.fit(documents(spark, rows + edge_case_rows()))


def test_identifies_unseen_texts_despite_class_imbalance(spark, model):
    assert list(model.exemplars) == ["aa", "bb", "cc", "ee"]
    rows = [
        (n, generate_text(-n - 1, 8, lang).upper())
        for n, lang in enumerate(list(SYLLABLES) * 100)
    ]
    predictions = sorted(model.identify(documents(spark, rows)).collect())
    assert [row.lang_pred for row in predictions] == list(SYLLABLES) * 100
    assert all(0.6 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 — \U0001f600"), (2, "語")]
    predictions = model.identify(documents(spark, rows)).collect()
    expected = [(n, not any(map(str.isalpha, text or ""))) for n, text in rows]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_multiset(expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_keep_identified_preserves_columns_and_drops_unknown_scripts(spark, model):
    valid_rows = [
        (1, generate_text(1, 30), None, "s"),
        (1, generate_text(1, 30), None, "s"),
        (None, generate_text(2, 30, "cc")),
    ]
    docs = documents(spark, [*valid_rows, (3, None), (4, "..."), (5, "語言語言語言")])
    assert to_multiset(model.keep_identified(docs)) == to_multiset(
        documents(spark, valid_rows)
    )


def test_tie_resolves_to_first_sorted_language_with_score_of_one_half(spark):
    tied_model = LanguageModel.fit(
        documents(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    )
    assert tied_model.identify(documents(spark, [(1, "same")])).first()[1:3] == (
        "xx",
        0.5,
    )


def test_empty_tables(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    untrained_model = LanguageModel.fit(documents(spark, []))
    assert untrained_model.identify(documents(spark, [(1, "text")])).collect() == [
        (1, "und", 0, None)
    ]
