from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tests.support import NO_BROADCAST_CONF, to_multiset, make_df, get_physical_plan
from tierlake.operators.dimensions import Dimension
from tierlake.operators.enrich import enrich
from tierlake.operators.joins import (
    BROADCAST_LIMIT_CONF,
    HotKeys,
    lookup_join,
    measure_bytes,
)
from tierlake.session import temporary_settings

NUM_ROWS = 60_000
LOOKUP_ROWS = [
    (None, "no key"),
    (1, "hot"),
    (1, "hot again"),
    (5, "cold"),
    (-1, "unused"),
]


def make_skewed_df(spark, hot_key=1):
    """Return a DataFrame in which a third of the rows have the key `hot_key`."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=64).select(key.alias("key"))


def brute_force_join(keys, how):
    for key in keys:
        matches = [
            (key, value) for lookup_key, value in LOOKUP_ROWS if lookup_key == key
        ]
        yield from {
            "inner": matches,
            "left": matches or [(key, None)],
            "left_semi": [(key,)] if matches else [],
            "left_anti": [] if matches else [(key,)],
        }[how]


@pytest.mark.parametrize("hot", [1, None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_brute_force(spark, how, hot):
    facts_df = make_skewed_df(spark, hot)
    lookup_df = make_df(spark, "key int, value string", LOOKUP_ROWS)
    expected = to_multiset(
        brute_force_join([row.key for row in facts_df.collect()], how)
    )
    for lookup_bytes in (0, 2**40):
        assert (
            to_multiset(lookup_join(facts_df, lookup_df, ["key"], how, lookup_bytes))
            == expected
        )


@pytest.mark.parametrize("hot", [1, None])
def test_hot_key_is_spread_across_partitions(spark, hot):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lookup_df = spark.range(NUM_ROWS).toDF("key")
        joined_df = lookup_join(
            make_skewed_df(spark, hot), lookup_df, ["key"], "left", 2**40
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < NUM_ROWS / 4


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert HotKeys(spark.range(NUM_ROWS), ["id"]).salts is None


@pytest.mark.parametrize(
    ("session", "strategy"),
    [
        ({}, "BroadcastHashJoin"),
        ({BROADCAST_LIMIT_CONF: "600000"}, "ShuffledHashJoin"),
        ({BROADCAST_LIMIT_CONF: "100000"}, "SortMergeJoin"),
        ({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}, "SortMergeJoin"),
    ],
)
def test_join_strategy_uses_measured_size_not_file_size(
    spark, tmp_path, session, strategy
):
    path = str(tmp_path / "compressible")
    spark.range(100).withColumn("text", repeat(lit("x"), 10_000)).write.parquet(path)
    lookup_df = spark.read.parquet(path)
    with temporary_settings(spark, session):
        joined_df = lookup_join(
            spark.range(1000), lookup_df, ["id"], "left", measure_bytes(lookup_df)
        )
        assert strategy in get_physical_plan(joined_df)


def test_rejects_join_types_that_would_return_replicated_lookup_rows(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_facts_join_point_in_time_or_latest_snapshot(spark, session):
    snapshot_rows = [
        (1, "old", "2025-01-10"),
        (2, "gone", "2025-01-10"),
        (1, "new", "2025-01-20"),
    ]
    snapshots_df = make_df(
        spark, "id long, value string, ingest_date string", snapshot_rows
    )
    dimension = Dimension.measure("thing", "id", snapshots_df)
    expected = [
        (1, "2025-01-09", None),
        (1, "2025-01-10", "old"),
        (2, "2025-01-19", "gone"),
        (1, "2025-01-20", "new"),
        (2, "2025-02-01", None),
    ]
    facts_df = make_df(
        spark, "id long, ingest_date string", [row[:2] for row in expected]
    )
    with temporary_settings(spark, session):
        assert to_multiset(dimension.attach(facts_df, "left")) == to_multiset(expected)
        assert to_multiset(
            dimension.newest().attach(facts_df).select("id", "value")
        ) == {(1, "new"): 3}


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_mark_handles_more_snapshots_than_fit_in_one_bitmask_word(spark, session):
    days = [str(datetime.date(2025, 1, 1) + datetime.timedelta(n)) for n in range(131)]
    rng = random.Random(2)
    fact_rows = [(key, day) for key in (None, "a", "b", "always") for day in days]
    sampled_rows = [
        (key, day) for key, day in fact_rows if key == "always" or rng.random() < 0.5
    ]
    snapshot_rows = [(key, day) for key, day in sampled_rows if day > days[0]]
    schema = "id string, ingest_date string"
    with temporary_settings(spark, session):
        dimension = Dimension.measure(
            "thing", "id", make_df(spark, schema, snapshot_rows * 2)
        )
        marked_df = dimension.mark(make_df(spark, schema, fact_rows), "listed")
        assert to_multiset(marked_df) == to_multiset(
            (*fact, fact in snapshot_rows) for fact in fact_rows
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joining_many_small_snapshots_does_not_shuffle_facts(spark, how):
    days = [str(datetime.date(2025, 1, 1) + datetime.timedelta(n)) for n in range(70)]
    rng = random.Random(3)
    snapshot_rows = [
        (key, rng.choice(["a", "b", None]), day)
        for day in days[1:]
        for key in [3, *rng.choices([None, 1, 2], k=4)]
    ]
    fact_rows = [(key, day) for key in (None, 1, 2, 4) for day in days]
    expected = []
    for fact in fact_rows:
        matches = [
            (*fact, value) for key, value, day in snapshot_rows if (key, day) == fact
        ]
        expected += matches or ([(*fact, None)] if how == "left" else [])
    snapshots_df = make_df(
        spark, "id long, value string, ingest_date string", snapshot_rows
    )
    dimension = Dimension.measure("thing", "id", snapshots_df)
    with temporary_settings(spark, {BROADCAST_LIMIT_CONF: str(dimension.size // 2)}):
        joined_df = dimension.attach(
            make_df(spark, "id long, ingest_date string", fact_rows), how
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(expected)


def test_broadcast_join_runs_after_shuffle_join(spark):
    def make_dimension(name, num_rows):
        columns = [f"id AS {name}_id", f"-id AS {name}", "'2025-01-01' AS ingest_date"]
        return Dimension.measure(
            name, f"{name}_id", spark.range(num_rows).selectExpr(*columns)
        )

    facts_df = make_df(
        spark, "few_id long, many_id long, ingest_date string", [(1, 2, "2025-01-01")]
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_CONF: "1000"}):
        joined_df = enrich(
            facts_df, [make_dimension("few", 3), make_dimension("many", 500)]
        )
        plan = get_physical_plan(joined_df)
        assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")
        assert to_multiset(joined_df) == to_multiset([(1, 2, "2025-01-01", -1, -2)])
