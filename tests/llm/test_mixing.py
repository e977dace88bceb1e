from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.support import documents, edge_case_rows, generate_text, has_python_udf
from tests.support import NO_BROADCAST_CONF, to_multiset, make_df, get_physical_plan
from tierlake.llm.mixing import SourceMixer, assign_cyclic_weights
from tierlake.session import temporary_settings

DOCS_PER_SOURCE = {"B": 6, "a": 400, "b": 60, "é": 25, "\U0001f600": 90, None: 70}


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def corpus():
    rng = random.Random(1)
    sources = [
        source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)
    ]
    return [
        (n, generate_text(n, rng.randint(1, 80)), None, source)
        for n, source in enumerate(sources)
    ]


def reference_allocation(sizes, weights, max_epochs=3):
    targets, budget, weights = {}, sum(sizes.values()), dict(weights)
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [s for s in weights if shares[s] > max_epochs * sizes[s]]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, corpus())
    return SourceMixer(docs, assign_cyclic_weights(docs, [5, 2, 1]))


def test_targets_are_capped_redistributed_and_met(mix):
    rows = mix.counts().collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in corpus():
        sizes[source] += size(text)
    targets = reference_allocation(sizes, zip(DOCS_PER_SOURCE, [5, 2, 1] * 2))
    assert targets["B"] == 3 * sizes["B"] and targets["é"] == 3 * sizes["é"]
    for row in rows:
        sampled_sizes[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * row.repeats
        assert abs(row.repeats - row.target / row.source_size) < 1 and row.repeats <= 3
    assert sampled_sizes == pytest.approx(targets, abs=10)


def test_documents_match_repeat_counts_and_preserve_columns(spark, mix):
    mixed_df = mix.documents()
    repeats = {row.doc_id: row.repeats for row in mix.counts().collect()}
    input_rows = documents(spark, corpus()).collect()
    assert to_multiset(mixed_df) == to_multiset(
        row for row in input_rows for _ in range(repeats[row.doc_id])
    )
    assert not has_python_udf(
        get_physical_plan(mixed_df) + get_physical_plan(mix.counts())
    )


def test_sampling_depends_on_seed_but_not_on_order_or_partitioning(spark, mix):
    docs = documents(spark, corpus()[::-1]).repartition(5)
    weights_df = assign_cyclic_weights(docs, [5, 2, 1])
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert to_multiset(SourceMixer(docs, weights_df).counts()) == to_multiset(
            mix.counts()
        )
    assert to_multiset(SourceMixer(docs, weights_df, seed=1).counts()) != to_multiset(
        mix.counts()
    )


def test_edge_case_rows_and_weights(spark):
    rows = [(*row, None, "odd") for row in edge_case_rows()]
    rows += [
        (1, "left out", None, "unweighted"),
        (2, None, None, "empty"),
        (3, "a b", None, None),
    ]
    weight_rows = [
        ("odd", 1.0),
        ("odd", 1.0),
        ("empty", 1.0),
        (None, 1.0),
        ("unweighted", None),
    ]
    weights_df = make_df(spark, "source string, weight double", weight_rows)
    counts_df = SourceMixer(
        documents(spark, rows), weights_df, share=10, max_epochs=2
    ).counts()
    expected = [
        (n, size(text), 2 * size(text) * (s != "unweighted")) for n, text, _, s in rows
    ]
    assert to_multiset(counts_df.select("doc_id", "size", "taken")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert SourceMixer(docs, assign_cyclic_weights(docs, [1])).counts().collect() == []
