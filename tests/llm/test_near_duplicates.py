from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, edge_case_rows, generate_text, split_words
from tests.support import NO_BROADCAST_CONF, to_multiset
from tierlake.llm.bag_minhash import ShingleBags
from tierlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tierlake.session import temporary_settings


def shingles(text, width=5):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1))
    return Counter(
        tuple(words[start : start + width]) or text or "" for start in starts
    )


def jaccard_similarity(a, b):
    intersection = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection) if intersection else 0


def brute_force_clusters(rows):
    bags = [shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if b not in clusters[a] and jaccard_similarity(bags[a], bags[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for index, members in enumerate(clusters):
        representative = min(
            members, key=lambda n: (rows[n][0] is None, rows[n][0] or 0, n)
        )
        yield rows[index][0], rows[representative][0], len(
            members
        ), index == representative


def replace_words(text, positions, tag):
    return " ".join(
        f"{tag}x{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def corpus():
    """Return rows with edited variants, an edit chain, boilerplate, duplicates and repeated shingles."""
    rng = random.Random(0)
    base = generate_text("base", 120)
    chain_start = generate_text("chain", 200)
    boilerplate = generate_text("stock", 70)
    texts = [
        replace_words(base, rng.sample(range(120), rng.randint(1, 4)), n)
        for n in range(80)
    ]
    texts += [
        replace_words(chain_start, range(0, 10 * step, 5), "c") for step in range(12)
    ]
    texts += [
        f"{generate_text(n, rng.randint(3, 40))} {boilerplate}" for n in range(60)
    ]
    texts += ["the same short text"] * 120 + ["The same, SHORT text!", "the same short"]
    texts += ["a b c d e " * repeats for repeats in (10, 12, 30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "counts",
    [
        [(1, 1)] * 30 + [(1, 0)] * 10,
        [(5, 3), (100, 70), (0, 9), (2, 2)],
        [(1000, 1500)],
        [(3, 4)],
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(counts):
    texts = [
        " ".join(f"w{n} " * pair[side] for n, pair in enumerate(counts))
        for side in (0, 1)
    ]
    expected = sum(map(min, counts)) / sum(map(max, counts))
    bags = ShingleBags(pa.array(texts), 1)
    collision_rate = np.mean(
        [np.equal(*bags.signatures(500, seed)) for seed in range(20)]
    )
    assert collision_rate == pytest.approx(expected, abs=0.02)
    assert bags.similarities([0], [1])[0] == bags.similarity_matrix()[0, 1] == expected


def test_similarity_matrix_matches_exact_jaccard_for_long_texts():
    text = generate_text(0, 6000)
    texts = [
        text,
        replace_words(text, range(0, 6000, 30), "a"),
        text[:9000] * 2,
        generate_text(1, 50),
    ]
    matrix = ShingleBags(pa.array(texts), 5).similarity_matrix()
    for a, b in combinations(range(len(texts)), 2):
        assert matrix[a, b] == jaccard_similarity(
            shingles(texts[a]), shingles(texts[b])
        )


def test_signatures_are_independent_of_batching():
    texts = [
        generate_text(n, num_words) for n, num_words in enumerate([1, 4, 5, 60, 20_000])
    ] + ["", "a b " * 50]
    batch_signatures = ShingleBags(pa.array(texts), 5).signatures(125)
    for text, signature in zip(texts, batch_signatures):
        assert (ShingleBags(pa.array([text]), 5).signatures(125)[0] == signature).all()


@pytest.mark.parametrize(
    ("block_load", "settings"), [(150_000, {}), (3000, NO_BROADCAST_CONF)]
)
def test_clusters_match_brute_force(spark, block_load, settings):
    rows = corpus() + edge_case_rows()
    with temporary_settings(spark, settings):
        result = cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_load=block_load)
        )
    assert to_multiset(result.drop("text_hash")) == to_multiset(
        brute_force_clusters(rows)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(0, 100)
    rows = [
        (2, text),
        (1, replace_words(text, [0], "a")),
        (None, text),
        *edge_case_rows(),
    ]
    expected = [
        row for row, (*_, is_kept) in zip(rows, brute_force_clusters(rows)) if is_kept
    ]
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
