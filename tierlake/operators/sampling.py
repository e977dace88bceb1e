"""Reproducible sampling with an exact sample size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, log, sequence

from tierlake.functions.draws import RandomDraws
from tierlake.operators.joins import null_safe_join
from tierlake.operators.ranking import top_n_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows per stratum, uniformly and without replacement.

    Adds `sample_no` and `stratum_rows`, the stratum's exact row count. Each row gets an exponential
    random sort key, and the rows with the smallest keys are selected. Duplicate rows need
    independent keys but are indistinguishable, and numbering them would send them all to one task.
    Instead, they are counted and only their smallest keys are generated, as order statistics: with
    n exponential variables remaining, the gap to the next smallest is exponential with rate n.
    """
    columns = df.columns
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    num_copies = col("_copies")
    copy_index = col("_copy")
    gap = -log(RandomDraws(seed, columns).unit(copy_index)) / (
        num_copies - copy_index + 1
    )
    candidates_df = counts_df.withColumn(
        "_copy", explode(sequence(lit(1), least(num_copies, lit(sample_size))))
    ).withColumn(
        "_wait", F.sum(gap).over(Window.partitionBy(*columns).orderBy(copy_index))
    )

    sampled_df = top_n_per_group(
        candidates_df, strata, ["_wait", *columns], sample_size
    )
    stratum_sizes_df = counts_df.groupBy(*strata).agg(
        F.sum(num_copies).alias("stratum_rows")
    )
    return null_safe_join(sampled_df, stratum_sizes_df, strata).select(
        *strata,
        col("rank").alias("sample_no"),
        "stratum_rows",
        *(name for name in columns if name not in strata),
    )
