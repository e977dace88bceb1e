from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, collect_list, desc, sort_array

from tests.support import NO_BROADCAST_CONF, to_multiset, make_df, get_physical_plan
from tierlake.operators import components
from tierlake.operators.ranking import with_running_totals, top_n_per_group
from tierlake.operators.sampling import stratified_sample
from tierlake.session import temporary_settings


def test_running_totals_are_correct_when_ties_span_partitions(spark):
    rows = [(row_id, 7 if row_id % 3 == 0 else row_id % 50) for row_id in range(3000)]
    ranked_df = with_running_totals(
        make_df(spark, "id long, amount long", rows), [desc("amount"), "id"], "amount"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(amount for _, amount in sorted_rows))
    assert to_multiset(ranked_df) == to_multiset(
        (*row, index + 1, running_totals[index], running_totals[-1])
        for index, row in enumerate(sorted_rows)
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert to_multiset(top_df) == to_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark):
    num_strata, sample_size = 2000, 4
    values = ["common"] * 12 + ["pair"] * 2 + [None, "a", "b", "c", "d", "e"]
    df = make_df(
        spark,
        "stratum long, value string",
        [(n, v) for n in range(num_strata) for v in values],
    )
    sample = stratified_sample(df, ["stratum"], sample_size, seed=1).collect()
    assert to_multiset((row.sample_no, row.stratum_rows) for row in sample) == {
        (index + 1, len(values)): num_strata for index in range(sample_size)
    }
    sampled_counts = Counter(row.value for row in sample)
    for value, frequency in Counter(values).items():
        expected = num_strata * sample_size * frequency / len(values)
        assert abs(sampled_counts[value] - expected) < 4 * expected**0.5
    assert not to_multiset((row.stratum, row.value) for row in sample) - to_multiset(df)
    assert to_multiset(
        stratified_sample(df.repartition(5), ["stratum"], sample_size, seed=1)
    ) == to_multiset(sample)
    assert to_multiset(
        stratified_sample(df, ["stratum"], sample_size, seed=2)
    ) != to_multiset(sample)


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_connected_components_converge_quickly_on_long_chains_and_stars(
    spark, monkeypatch, session
):
    shuffled_nodes = random.Random(1).sample(range(1000, 1400), 400)
    groups = [list(range(600)), shuffled_nodes, list(range(2000, 2300)), [5000]]
    edges = [edge for chain in groups[:2] for edge in zip(chain, chain[1:])]
    edges += [(2299, node) for node in groups[2]]
    merge_calls = []
    original_merge = components._merge_neighbours
    monkeypatch.setattr(
        components,
        "_merge_neighbours",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    nodes_df = make_df(
        spark, "node long", [(node,) for group in groups for node in group]
    )
    with temporary_settings(spark, session):
        labelled_df = components.connected_components(
            nodes_df, make_df(spark, "a long, b long", edges)
        )
        actual = (
            labelled_df.groupBy("component")
            .agg(sort_array(collect_list("node")))
            .collect()
        )
    assert sorted(members for _, members in actual) == [
        sorted(group) for group in groups
    ]
    assert len(merge_calls) < 40
