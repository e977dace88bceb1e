"""Entity resolution for customer ids that refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, isnotnull, lit

from tierlake.functions.text import comparable_text
from tierlake.operators.components import connected_components
from tierlake.operators.joins import lookup_join
from tierlake.session import checkpoint


def cluster_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return every customer id with its `cluster_id` (the cluster's smallest id) and `cluster_size`.

    Two ids match if they ever shared a name and city, ignoring case and whitespace. Matches are
    transitive across address changes. Each id is linked to the smallest id with the same name and
    city rather than pairwise, so the edge count stays linear even for common names.
    """
    # Normalized text contains no newlines, so a newline is a safe delimiter.
    match_key = concat(
        comparable_text(col("name")), lit("\n"), comparable_text(col("city"))
    )
    valid_df = customers.filter(isnotnull("customer_id"))
    identities_df = checkpoint(
        valid_df.select(
            col("customer_id").alias("node"), match_key.alias("person")
        ).distinct()
    )
    matchable_df = identities_df.filter(isnotnull("person"))
    match_groups_df = matchable_df.groupBy("person").agg(
        F.min("node").alias("first"), count("*").alias("ids")
    )
    edges_df = checkpoint(
        lookup_join(
            matchable_df, match_groups_df.filter(col("ids") > 1), ["person"]
        ).select("node", "first")
    )

    components_df = checkpoint(
        connected_components(edges_df.select("node").distinct(), edges_df)
    )
    clusters_df = components_df.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members_df = lookup_join(components_df, clusters_df, ["component"])
    all_ids_df = identities_df.select("node").distinct()
    return all_ids_df.join(members_df, "node", "left").select(
        col("node").alias("customer_id"),
        coalesce("cluster_id", "node").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
