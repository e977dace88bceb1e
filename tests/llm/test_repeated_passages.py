from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tests.llm.support import NO_COALESCE_CONF, documents, edge_case_rows, generate_text
from tests.support import NO_BROADCAST_CONF, to_multiset, make_df
from tierlake.llm.common_prefixes import common_prefix_lengths
from tierlake.llm.repeated_passages import remove_repeated_passages
from tierlake.llm.suffix_ranks import rank_repeated_suffixes
from tierlake.llm.suffix_sample import sample_windows
from tierlake.llm.tables import select_key_and_text, workspace
from tierlake.session import temporary_settings

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}


def brute_force_remove_passages(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def test_passages_near_length_threshold_match_brute_force(spark):
    rng = random.Random(0)
    boilerplate = generate_text("stock", 200, "cc")
    rows = [
        (1, "-" * 400),
        (2, "=" * 401),
        (3, "ab" * 900),
        (4, boilerplate[:900] + "|" + boilerplate[:900]),
    ]
    for doc_id in range(10, 130):
        start = rng.randrange(300)
        passage = boilerplate[start : start + rng.randint(300, 700)]
        rows.append(
            (
                doc_id,
                generate_text(doc_id, rng.choice([0, 40]))
                + passage
                + generate_text(-doc_id, 9),
            )
        )
    for length in (399, 400, 401, 450, 800):
        passage = generate_text(("pair", length), 300)[:length]
        rows += [
            (length, f"{generate_text(length, 50)}<{passage}>"),
            (-length, f"[{passage}]{generate_text(0, 9)}"),
        ]
    text_to_split = generate_text("halves", 120)[:600]
    rows += [
        (5, text_to_split),
        (6, text_to_split[:300]),
        (7, text_to_split[300:]),
        *edge_case_rows(),
    ]
    with temporary_settings(spark, NO_COALESCE_CONF):
        result = remove_repeated_passages(documents(spark, rows))
    assert to_multiset(result) == to_multiset(brute_force_remove_passages(rows, 400))


@pytest.mark.parametrize(
    ("length", "seed_bytes", "more"), [(13, 2, {}), (24, 24, NO_BROADCAST_CONF)]
)
def test_binary_alphabet_texts_match_brute_force(spark, length, seed_bytes, more):
    rng = random.Random(length)
    weights = [1, 1] if length < 20 else [5, 1]
    rows = [
        (n, "".join(rng.choices("ab", weights, k=rng.randint(0, 70))))
        for n in range(70)
    ]
    expected = list(brute_force_remove_passages(rows, length))
    assert sum(0 < len(kept_bytes) < size for _, size, _, kept_bytes in expected) > 10
    with temporary_settings(spark, NO_COALESCE_CONF | SMALL_BATCH_CONF | more):
        result = remove_repeated_passages(documents(spark, rows), length, seed_bytes)
        assert to_multiset(result) == to_multiset(expected)


def test_excerpts_add_few_sampled_windows_to_duplicated_passage(spark):
    def count_windows(rows):
        with workspace(spark, "test") as work:
            windows_df = sample_windows(
                select_key_and_text(documents(spark, rows)), 400, work
            )
            return windows_df.filter("doc_id < 30").count()

    passage = generate_text("passage", 300)[:900]
    duplicates = [(n, passage) for n in range(30)]
    excerpts = [(100 + n, passage[5 * n : 5 * n + 600]) for n in range(1, 41)]
    assert count_windows(duplicates + excerpts) <= count_windows(duplicates) + 2 * len(
        excerpts
    )


def test_suffix_ranks_are_lexicographic_when_ties_span_partitions(spark):
    rng = random.Random(0)
    windows = [bytes(rng.choices(b"\0a\xff", k=5)) for _ in range(400)] + [
        b"aaaaa"
    ] * 400
    suffixes_df = make_df(spark, "suffix long, window binary", enumerate(windows))
    with temporary_settings(spark, NO_COALESCE_CONF | SMALL_BATCH_CONF), workspace(
        spark, "test"
    ) as work:
        ranks = dict(rank_repeated_suffixes(suffixes_df, 5, 2, work).collect())
    assert set(ranks) == {
        n for n, window in enumerate(windows) if windows.count(window) > 1
    }
    ranked_windows = [
        window
        for _, window in sorted({(rank, windows[n]) for n, rank in ranks.items()})
    ]
    assert ranked_windows == sorted(set(ranked_windows)) and len(ranked_windows) == len(
        set(ranks.values())
    )


def test_finds_common_prefixes_across_partitions(spark):
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"\0a", k=rng.randint(0, 14))) for _ in range(150)] + [
        b"a\0a"
    ] * 150
    texts_df = make_df(spark, "id long, text binary", enumerate(texts))
    with temporary_settings(spark, NO_COALESCE_CONF | SMALL_BATCH_CONF), workspace(
        spark, "test"
    ) as work:
        result = common_prefix_lengths(texts_df, 2, work).collect()
    pairs = permutations(enumerate(texts), 2)
    expected = {(n, len(os.path.commonprefix([a, b]))) for (n, a), (_, b) in pairs}
    assert to_multiset(result) == to_multiset(pair for pair in expected if pair[1] >= 2)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
