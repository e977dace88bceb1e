from __future__ import annotations

import random

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import NO_BROADCAST_CONF, to_multiset, make_df
from tierlake.llm.contamination import drop_contaminated, find_contamination
from tierlake.session import temporary_settings

BENCHMARK_ITEMS = [
    *((n, generate_text(("item", n), 25)) for n in range(5)),
    (0, generate_text(("item", 0), 25)),
    (10, generate_text(("item", 1), 14)),
    (11, "Zed"),
    (12, "one TWO"),
    (13, "a b a b a b a"),
    (14, None),
    (15, "?!"),
    (None, "an item without an id"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def corpus():
    rng = random.Random(0)
    rows = [(1, "zed"), (2, "One, two one"), (3, "b a " * 6), (5, "a b")]
    rows.append((4, "An item without an ID."))
    for doc_id in range(10, 110):
        words = rng.choice(BENCHMARK_ITEMS[:5])[1].split()[rng.randint(0, 12) :][
            : rng.randint(8, 20)
        ]
        if doc_id % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        padding = [
            generate_text((doc_id, side), rng.choice([0, 2, 30])) for side in "ab"
        ]
        rows.append(
            (doc_id, " ".join([padding[0], "\n".join(words).upper(), padding[1]]))
        )
    return [*rows, rows[0], (1, "no hit under the same id"), (None, "zed zed")]


def brute_force_contamination(rows, containment):
    windows = {
        (item_id, tuple(words[start : start + 10]))
        for item_id, words in (
            (item_id, split_words(text)) for item_id, text in BENCHMARK_ITEMS
        )
        for start in range(max(len(words) - 9, 1) if words else 0)
    }
    vocabulary = {word for _, window in windows for word in window}
    for doc_id, text in rows:
        words, matched_positions, matched_items = split_words(text), set(), set()
        candidates = [
            pos
            for pos in range(len(words))
            if not vocabulary.isdisjoint(words[pos : pos + 10])
        ]
        for item_id, window in windows:
            num_trigrams = max(len(window) - 2, 1)
            for pos in candidates:
                doc_window = tuple(words[pos : pos + len(window)])
                if doc_window == window or (
                    containment < 1
                    and len(doc_window) == len(window)
                    and sum(
                        doc_window[n : n + 3] == window[n : n + 3]
                        for n in range(num_trigrams)
                    )
                    / num_trigrams
                    >= containment
                ):
                    matched_positions.update(range(pos, pos + len(window)))
                    matched_items.add(item_id)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_items - {None}
        )


def test_exact_hits_match_brute_force(spark):
    rows = corpus() + edge_case_rows()
    result = find_contamination(documents(spark, rows), make_benchmark_df(spark))
    assert to_multiset(result.drop("text_hash")) == to_multiset(
        brute_force_contamination(rows, 1.0)
    )


def test_partial_containment_matches_brute_force_without_broadcasts(spark):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        result = find_contamination(
            documents(spark, corpus()), make_benchmark_df(spark), containment=0.6
        )
    assert to_multiset(result.drop("text_hash")) == to_multiset(
        brute_force_contamination(corpus(), 0.6)
    )


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    clean_rows = [
        row
        for row, report in zip(corpus(), brute_force_contamination(corpus(), 1.0))
        if not report[2]
    ]
    result = drop_contaminated(documents(spark, corpus()), make_benchmark_df(spark))
    assert 0 < len(clean_rows) < 60 and to_multiset(result) == to_multiset(
        documents(spark, clean_rows)
    )


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, "zed")], [])])
def test_empty_tables(spark, rows, items):
    result = find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    assert result.drop("text_hash").collect() == [(1, 1, [], [])] * len(rows)
