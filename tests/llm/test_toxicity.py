from __future__ import annotations

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, make_df
from tierlake.llm.toxicity import ToxicityModel, build_training_sample

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults, invented for these tests.
INSULTS = ["blorfwit", "grubnoodle", "zonkface", "plonkus"]


def make_document(doc_id):
    """Return a document's text and the span of a sentence that is toxic in every fifth document."""
    sentence = f"Taki {INSULTS[doc_id % 4]} moñu" if doc_id % 5 == 0 else "Taki moñu"
    prefix, suffix = (
        generate_text((doc_id, side), 20 + doc_id % 90, "bb") for side in "ab"
    )
    return f"{prefix}. {sentence}! {suffix}", (
        len(prefix) + 2,
        len(prefix) + 2 + len(sentence),
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(n, make_document(n)[0]) for n in range(600)] + edge_case_rows()
    )
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (9000, 1),
        (9001, 0),
        (9006, 0),
        (12345, 1),
    ]
    return ToxicityModel.fit(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), docs_per_class=300
    )


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    rows = model.score(
        documents(spark, [(n, make_document(n)[0]) for n in range(1000, 1300)])
    ).collect()
    assert len(rows) == 300
    for row in rows:
        is_toxic = row.doc_id % 5 == 0
        assert (row.score >= 0.5) == is_toxic
        assert [span[:2] for span in row.offending] == [
            make_document(row.doc_id)[1]
        ] * is_toxic


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["ta zonkface", "ki mo", "nu"]
    docs_df = documents(spark, enumerate([*sentences, ".\n".join(sentences)]))
    scores = dict(model.score(docs_df).drop("offending").collect())
    assert 1 - scores[3] == pytest.approx(
        (1 - scores[0]) * (1 - scores[1]) * (1 - scores[2])
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rows = [*edge_case_rows(), (1, generate_text(1, 50_000, "bb") + ". plonkus")]
    actual = model.score(documents(spark, rows)).collect()
    expected_zero_flags = to_multiset(
        (doc_id, not split_words(text)) for doc_id, text in rows
    )
    assert (
        to_multiset((row.doc_id, row.score == 0) for row in actual)
        == expected_zero_flags
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert next(row for row in actual if row.doc_id == 1).offending[-1].end == len(
        rows[-1][1]
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_flags_nothing_when_a_label_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, "")])
    labels = with_conflicting_columns(make_df(spark, "doc_id long, given int", labels))
    fallback_model = ToxicityModel.fit(
        docs_df, labels.withColumn("toxic", labels.given)
    )
    assert all(
        row.score < 0.01 and not row.offending
        for row in fallback_model.score(docs_df).collect()
    )


def test_training_sample_deduplicates_ids_and_labels(spark):
    docs_df = documents(
        spark, [(1, f"copy {n:03}") for n in range(500)] + [(2, "once"), (2, None)]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 1)] * 50 + [(2, 0)])
    sample = build_training_sample(docs_df, labels_df, docs_per_class=5)
    assert to_multiset(sample) == to_multiset(
        [(1, 1, 1.0, "copy 499"), (2, 0, 1.0, "once")]
    )
