"""Connected components by iterative graph contraction.

In each iteration every node merges into its lowest-priority neighbour, unless its own priority is
lower, and the edges are rewritten to connect the merged nodes. Random priorities eliminate a
constant fraction of the nodes per iteration, so even a long chain needs only O(log n) iterations,
each smaller than the last (Boegeholz, Brand and Todor, "In-database connected component analysis",
2020). No step collects a node's neighbours or a whole component in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tierlake.operators.joins import HotKeys, lookup_join, measure_bytes
from tierlake.session import checkpoint, materialize_to_parquet


@dataclass(frozen=True)
class _MergeStep:
    """A mapping from each `node` merged in one iteration to the `target` it was merged into."""

    rows: DataFrame
    size: int

    def applied_to(
        self, rows: DataFrame, column: str, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        lookup = self.rows.select(
            col("node").alias(column), col("target").alias("_merged")
        )
        joined = lookup_join(rows, lookup, [column], "left", self.size, hot_keys)
        return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")


def _merge_neighbours(links: DataFrame, number: int) -> _MergeStep:
    directed_edges = links.select(
        inline(
            array(
                struct(col("low").alias("node"), col("high").alias("other")),
                struct(col("high").alias("node"), col("low").alias("other")),
            )
        )
    )
    node, neighbour = col("node"), col("other")
    # Using ids as priorities contracts a star centred on its smallest id in one iteration, but barely
    # shortens a chain of ascending ids. Random priorities on alternate iterations handle that case.
    node_priority, neighbour_priority = (
        (xxhash64(lit(number), endpoint) if number % 2 else endpoint)
        for endpoint in (node, neighbour)
    )
    merges = checkpoint(
        directed_edges.filter(neighbour_priority < node_priority)
        .groupBy(node)
        .agg(min_by(neighbour, neighbour_priority).alias("target"))
    )
    return _MergeStep(merges, measure_bytes(merges))


def _distinct_edges(pairs: DataFrame, left: str, right: str) -> DataFrame:
    edges = pairs.select(
        least(left, right).alias("low"), greatest(left, right).alias("high")
    )
    return materialize_to_parquet(
        edges.filter(col("low") != col("high")).distinct(), "links"
    )


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component` in the graph defined by `pairs`.

    `pairs` is an edge list with two columns of node ids. A component's id is the id of an
    arbitrary one of its nodes.
    """
    edges = _distinct_edges(pairs, *pairs.columns)
    steps: list[_MergeStep] = []
    while not edges.isEmpty():
        step = _merge_neighbours(edges, len(steps))
        hot_keys = HotKeys(edges, ["low", "high"])
        contracted = step.applied_to(
            step.applied_to(edges, "low", hot_keys), "high", hot_keys
        )
        edges = _distinct_edges(contracted, "low", "high")
        steps.append(step)

    labelled = nodes.withColumn("component", col("node"))
    if not steps:
        return labelled
    # Compose the steps in reverse, smallest first, so the full node table is joined only once.
    mapping = steps.pop()
    for earlier_step in reversed(steps):
        merged_later = mapping.rows.join(earlier_step.rows, "node", "left_anti")
        composed = mapping.applied_to(earlier_step.rows, "target").unionByName(
            merged_later
        )
        mapping = _MergeStep(
            materialize_to_parquet(composed, "merges"), earlier_step.size + mapping.size
        )
    return mapping.applied_to(labelled, "component")
