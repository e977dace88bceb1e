from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import count, count_if, lit, spark_partition_id

from tests.llm.support import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    has_python_udf,
    sha256,
)
from tests.support import to_multiset, get_physical_plan
from tierlake.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text)


@pytest.fixture(scope="module")
def rows():
    rows = [(n, generate_text(n % 700, 5)) for n in range(1500)]
    rows += [(2000 + n, "Hot TEXT" if n % 2 else "hot text") for n in range(900)]
    rows += [
        (2899, "hot text"),
        (None, "hot text"),
        (3000, "É"),
        (3001, "é"),
        *edge_case_rows(),
    ]
    return rows + [(None, "only rows without an id")] * 400


@pytest.mark.parametrize("counters", [8, 4096])
def test_marking_matches_brute_force_regardless_of_sketch_size(spark, rows, counters):
    marked_df = mark_exact_duplicates(documents(spark, rows), counters)
    assert to_multiset(marked_df) == to_multiset(brute_force_exact_duplicates(rows))
    assert "BroadcastHashJoin" in get_physical_plan(marked_df) and not has_python_udf(
        get_physical_plan(marked_df)
    )


def test_duplicates_sharing_the_kept_id_are_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, 1, 8).select(
        lit(7).alias("doc_id"), lit("a").alias("text")
    )
    by_partition = mark_exact_duplicates(duplicates_df).groupBy(spark_partition_id())
    partitions = by_partition.agg(
        count("*").alias("size"), count_if("kept").alias("kept")
    ).collect()
    assert max(partition.size for partition in partitions) <= 2000
    assert sum(partition.kept for partition in partitions) == 1


def test_drop_exact_duplicates_returns_kept_rows_with_all_columns(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["row", "number", "champion", "text_sha256"], lit("mine")
    )
    docs = documents(spark, rows).withColumns(conflicting_columns)
    deduplicated_df = drop_exact_duplicates(docs)
    result = deduplicated_df.collect()
    expected = [
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in brute_force_exact_duplicates(rows)
        if is_kept
    ]
    assert to_multiset(
        (row.doc_id, sha256(lower_ascii(row.text))) for row in result
    ) == to_multiset(expected)
    assert deduplicated_df.columns == docs.columns
    assert {row[name] for row in result for name in conflicting_columns} == {"mine"}


@pytest.mark.parametrize("job", [mark_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, job):
    assert job(documents(spark, [])).collect() == []
