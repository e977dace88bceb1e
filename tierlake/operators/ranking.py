"""Ranks and running totals that avoid processing an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
)

from tierlake.functions.money import total
from tierlake.session import checkpoint, get_shuffle_partitions


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle, so each task sends at most `n` rows
    per group to the window. This optimization applies for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a global `rank`, `running_total` and `grand_total`. `order_by` must have no ties.

    Rows are range-partitioned and summed in parallel. Each partition is then offset by the totals
    of the preceding partitions, which are held in a table with one row per partition.
    """
    spark = df.sparkSession
    # Range boundaries are sampled, so checkpoint to keep them identical across both uses.
    partitioned_df = checkpoint(
        df.repartitionByRange(get_shuffle_partitions(spark), *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("rows"), total(amount_col).alias("amount")
    )
    offsets_df = checkpoint(_range_offsets(totals_df))

    window = Window.partitionBy("_range").orderBy(*order_by)
    running_sum = F.sum(amount_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.repartitionById(get_shuffle_partitions(spark), "_range")
        .join(broadcast(offsets_df), "_range")
        .select(
            *df.columns,
            (col("_rows_before") + row_number().over(window)).alias("rank"),
            (col("_amount_before") + coalesce(running_sum, lit(0))).alias(
                "running_total"
            ),
            "grand_total",
        )
    )


def _range_offsets(totals_df: DataFrame) -> DataFrame:
    window = Window.orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals_df.select(
        "_range",
        coalesce(F.sum("rows").over(preceding_window), lit(0)).alias("_rows_before"),
        coalesce(F.sum("amount").over(preceding_window), lit(0)).alias(
            "_amount_before"
        ),
        F.sum("amount").over(full_window).alias("grand_total"),
    )
