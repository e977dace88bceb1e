"""Near-duplicate clustering using BagMinHash signatures, LSH banding and exact verification.

Documents whose signatures match in a band share a bucket. The clusters are the same as those from
an all-pairs comparison within each bucket, but are computed without enumerating those pairs:

1. Identical texts are collapsed to a single representative.
2. Each document is compared with the leaders of its buckets, which resolves nearly all buckets.
3. In unresolved buckets, documents that share too few shingles with other clusters are pruned.
4. The rest are compared exactly in size-bounded block pairs, each emitting only a spanning forest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from tierlake.llm.bag_minhash import ShingleBags, compute_band_keys
from tierlake.llm.groups import with_group_aggregates
from tierlake.llm.tables import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Workspace,
    apply_keep_flags,
    select_key_and_text,
    materialize,
    workspace,
)
from tierlake.llm.tasks import Columns, as_job, select_batch_columns, map_texts
from tierlake.operators.components import connected_components
from tierlake.operators.joins import UNBOUNDED_BYTES, HotKeys, lookup_join
from tierlake.session import get_shuffle_partitions

# Fixed overhead added to each document's shingle count when sizing blocks. It bounds the size of
# a block pair's similarity matrix.
_PER_DOCUMENT_COST = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s^`band_rows`)^`bands`. With
    the defaults, this false negative rate is 1 in 20,000 at 0.8 and 2 in 10^10 at 0.9.
    `block_load` limits the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    seed: int = 0
    block_load: int = 150_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold lies above 0 and up to 1, and all sizes are positive"
            )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(batch: pa.RecordBatch) -> Columns:
        bags = ShingleBags(batch["text"], config.shingle_words)
        band_keys = compute_band_keys(
            bags.signatures(config.bands * config.band_rows, config.seed), config.bands
        )
        buckets = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), config.bands)
        return select_batch_columns(batch, [*KEY_COLUMNS, "digest"]) | {
            "size": bags.sizes,
            "buckets": buckets,
        }

    with_digest = texts.withColumn("digest", left(sha2("text", 256), lit(32)))
    schema = f"{KEY_SCHEMA}, digest string, size long, buckets array<long>"
    return map_texts(with_digest, compute_buckets, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _find_bucket_members(nodes: DataFrame, ws: Workspace) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's `leader`.

    The leader is the member whose shared buckets have the largest total size. Among many variants
    of one text, this is the least edited one, which most of the others are similar to.
    """
    memberships = nodes.select("node", "size", explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        memberships, "bucket", members=count("*")
    ).filter("members > 1")
    total_bucket_size = F.sum("members").over(Window.partitionBy("node"))
    collisions = ws.store(
        collisions.withColumn("reach", total_bucket_size), "shared_buckets"
    )
    with_leader = with_group_aggregates(
        collisions, "bucket", best=F.max(struct("reach", "node"))
    )
    leader_cols = [
        col("best.node").alias("leader"),
        col("best.reach").alias("leader_reach"),
    ]
    return ws.store(
        with_leader.select("bucket", "members", "node", "size", *leader_cols), "members"
    )


class _CandidateTexts:
    """Materialized texts of the nodes that share a bucket, so no other text is read again."""

    def __init__(
        self, docs: DataFrame, nodes: DataFrame, members: DataFrame, ws: Workspace
    ):
        candidate_nodes = members.select("node").distinct()
        candidate_keys = nodes.select(*KEY_COLUMNS, "node").join(
            candidate_nodes.hint("merge"), "node", "left_semi"
        )
        texts = (
            lookup_join(docs, candidate_keys, KEY_COLUMNS)
            .select("node", "text")
            .distinct()
        )
        self._rows = ws.store(texts, "texts")

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the `text` of each row's `node`, which must not be a hot key."""
        return df.join(self._rows.hint("merge"), "node")

    def attach_leaders(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        leader_texts = self._rows.toDF("leader", "leader_text")
        return lookup_join(
            df, leader_texts, ["leader"], "inner", UNBOUNDED_BYTES, hot_keys
        )


def _find_leader_edges(
    members: DataFrame, texts: _CandidateTexts, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        leaders = batch["leader_text"].dictionary_encode()
        bags = ShingleBags(
            pa.concat_arrays([batch["text"], leaders.dictionary]), config.shingle_words
        )
        num_rows = batch.num_rows
        similarities = bags.similarities(
            np.arange(num_rows), leaders.indices.to_numpy() + num_rows
        )
        return select_batch_columns(
            batch, edge_cols, np.flatnonzero(similarities >= config.threshold)
        )

    edge_cols = ["node", "leader", "leader_reach"]
    pairs = members.filter("node != leader").select(edge_cols).distinct()
    pairs = texts.attach_leaders(texts.attach(pairs), HotKeys(members, ["leader"]))
    return map_texts(pairs, verify_pairs, "node long, leader long, leader_reach long")


def _find_unresolved_members(
    members: DataFrame, edges: DataFrame, ws: Workspace
) -> DataFrame:
    """Return the members of buckets that may contain undiscovered edges.

    Members with the same `label` are already known to be connected.
    """
    best_leader = F.max(struct("leader_reach", "leader"))["leader"]
    labels = edges.groupBy("node").agg(best_leader.alias("label"))
    labelled = members.filter("members > 2").join(labels.hint("merge"), "node", "left")
    labelled = ws.store(
        labelled.withColumn("label", coalesce("label", "node")), "labelled"
    )
    label = col("label")
    with_bucket_stats = with_group_aggregates(
        labelled,
        "bucket",
        lowest=F.min(label),
        highest=F.max(label),
        leading=F.max(when(col("node") == col("leader"), label)),
        smallest=F.min("size"),
    )
    is_outsider = (label != col("leading")).alias("is_outsider")
    unresolved = with_bucket_stats.filter("lowest != highest")
    return unresolved.select("bucket", "node", "size", "label", "smallest", is_outsider)


def _filter_by_overlap_bound(
    members: DataFrame, texts: _CandidateTexts, config: SimilarityConfig, ws: Workspace
) -> DataFrame:
    """Keep members that could still reach the threshold with a document of a different label.

    A member's overlap is bounded by the number of its shingles that occur in any such document.
    This prunes documents that share only boilerplate, no matter how many there are.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        bags = ShingleBags(batch["text"], config.shingle_words)
        doc_cols = select_batch_columns(batch, ["node", "label"], bags.owners)
        return doc_cols | {"unit": bags.units().view(np.int64)}

    docs = texts.attach(members.select("node", "label").distinct())
    shingles = ws.store(
        map_texts(docs, explode_shingles, "node long, label long, unit long"), "units"
    )
    shingles = with_group_aggregates(
        shingles, "unit", lowest=F.min("label"), highest=F.max("label")
    )
    overlaps = (
        shingles.filter("lowest != highest")
        .groupBy("node")
        .agg(count("*").alias("overlap"))
    )
    overlap = col("overlap")
    min_union_size = col("size") + greatest(col("smallest") - overlap, lit(0))
    with_overlap = members.join(overlaps.hint("merge"), "node")
    return with_overlap.filter(overlap / min_union_size >= config.threshold)


def _assign_block_pairs(members: DataFrame, block_load: int) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate each member to its block pairs.

    Members outside the leader's cluster (`is_outsider`) go in the first blocks. The leader's
    cluster fills the remaining blocks, which do not need to be compared with each other.
    """
    is_outsider = col("is_outsider")
    load = col("size") + _PER_DOCUMENT_COST
    with_loads = with_group_aggregates(
        members,
        "bucket",
        outside=F.sum(when(is_outsider, load).otherwise(0)),
        inside=F.sum(when(is_outsider, 0).otherwise(load)),
        lowest=F.min("label"),
        highest=F.max("label"),
    ).filter("lowest != highest")
    outsider_blocks, leader_blocks = (
        ceil(col(name) / block_load) for name in ("outside", "inside")
    )

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("node"), num_blocks)

    block_id = when(is_outsider, hash_to_block(outsider_blocks)).otherwise(
        outsider_blocks + hash_to_block(leader_blocks)
    )
    other_block_ids = sequence(
        lit(0),
        when(is_outsider, outsider_blocks + leader_blocks).otherwise(outsider_blocks)
        - 1,
    )
    replicated = with_loads.select(
        "bucket", "node", block_id.alias("own"), explode(other_block_ids).alias("other")
    )
    pair_cols = least("own", "other").alias("low"), greatest("own", "other").alias(
        "high"
    )
    return replicated.select("bucket", *pair_cols, "node")


def _find_block_pair_edges(
    members: DataFrame, texts: _CandidateTexts, config: SimilarityConfig
) -> DataFrame:
    @as_job
    def build_spanning_forest(block_pair: pa.Table) -> pa.Table:
        bags = ShingleBags(block_pair["text"].combine_chunks(), config.shingle_words)
        is_similar = bags.similarity_matrix() >= config.threshold
        roots = np.full(block_pair.num_rows, -1)
        for root in range(block_pair.num_rows):
            frontier = [root] if roots[root] < 0 else []
            while len(frontier):
                roots[frontier] = root
                frontier = np.flatnonzero(
                    is_similar[frontier].any(axis=0) & (roots < 0)
                )
        nodes = block_pair["node"].to_numpy()
        is_non_root = nodes != nodes[roots]
        return pa.table(
            {"node": nodes[is_non_root], "leader": nodes[roots][is_non_root]}
        )

    group_keys = ["bucket", "low", "high"]
    block_pairs = texts.attach(_assign_block_pairs(members, config.block_load))
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    block_pairs = block_pairs.repartition(
        get_shuffle_partitions(members.sparkSession), *group_keys
    )
    return block_pairs.groupBy(group_keys).applyInArrow(
        build_spanning_forest, "node long, leader long"
    )


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, ws: Workspace
) -> DataFrame:
    """Return enough verified edges to connect all similar `nodes` that share a bucket."""
    members = _find_bucket_members(nodes, ws)
    texts = _CandidateTexts(docs, nodes, members, ws)
    edges = ws.store(_find_leader_edges(members, texts, config), "links")
    unresolved = ws.store(_find_unresolved_members(members, edges, ws), "unsettled")
    edges = edges.select("node", "leader")
    if unresolved.isEmpty():
        return edges
    candidates = ws.store(
        _filter_by_overlap_bound(unresolved, texts, config, ws), "contenders"
    )
    return edges.union(_find_block_pair_edges(candidates, texts, config))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and flag the row to keep in each cluster.

    Returns one row per input row: `doc_id`, `text_hash`, `class_id`, `class_size` and `kept`.

    Two documents match if the weighted Jaccard similarity of their word shingle multisets is at
    least `config.threshold`. Clusters are the connected components of the match graph. `class_id`
    is the smallest id in the cluster, and exactly one row with that id is kept, even if ids tie or
    rows are duplicated.

    A text shorter than one shingle matches only texts with the same words. A text without words
    matches only identical text, and null is treated as empty. Long texts are not truncated. Rows
    with null or duplicate ids are clustered normally; null ids rank last when choosing `class_id`.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_key_and_text(docs)
    with workspace(docs.sparkSession, "near_duplicates") as ws:
        signatures = ws.store(_compute_signatures(texts, config), "signatures")
        doc_nodes = ws.store(
            with_group_aggregates(signatures, "digest", node=F.min("row")), "rows"
        )
        edges = _find_duplicate_edges(
            texts, doc_nodes.filter("row = node AND size > 0"), config, ws
        )

        components = connected_components(
            doc_nodes.select(*KEY_COLUMNS, "row", "node"), edges
        )
        clusters = with_group_aggregates(
            ws.store(components, "components"),
            "component",
            first=F.min(struct(isnull("doc_id"), *KEY_COLUMNS, "row")),
            class_size=count("*"),
        )
        keep_flag = (col("row") == col("first.row")).alias("kept")
        cluster_id = col("first.doc_id").alias("class_id")
        return materialize(
            clusters.select(*KEY_COLUMNS, cluster_id, "class_size", keep_flag),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that `cluster_near_duplicates` keeps per cluster, preserving all columns."""
    return apply_keep_flags(
        docs, cluster_near_duplicates(docs, config).filter("class_size > 1")
    )
