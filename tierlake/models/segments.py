"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    avg,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tierlake.functions.dates import days_between
from tierlake.functions.money import from_cents
from tierlake.functions.search import search_sorted
from tierlake.operators.measures import sales_total_aggs
from tierlake.schemas import INGEST_DATE
from tierlake.session import checkpoint

FEATURES = ("sales_rows", "revenue", "idle_days")

# The width of a grid cell, in standard deviations.
_GRID_CELL_WIDTH = 0.02
_NUM_QUANTILES = 128


def customer_activity(sales: DataFrame, as_of: str) -> DataFrame:
    """Return each customer's sales count, revenue and days from their last sale to `as_of`."""
    last_sale_date = F.max(F.col(INGEST_DATE).cast("date"))
    return (
        sales.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            *sales_total_aggs(sales),
            days_between(last_sale_date, lit(as_of)).alias("idle_days"),
        )
        .withColumn("revenue", from_cents(F.col("cents")))
        .select("customer_id", *FEATURES)
    )


def _standardize_features(activity: DataFrame) -> list[Column]:
    """Log-transform and standardize the features so the largest buyers don't dominate clustering."""
    log_cols = [log1p(greatest(F.col(name), lit(0))) for name in FEATURES]
    stats = activity.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]


def _bin_features(activity: DataFrame, features: list[Column]) -> list[Column]:
    """Bin each feature on a fine grid and at its quantiles, which split up dense regions."""
    probabilities = [i / _NUM_QUANTILES for i in range(1, _NUM_QUANTILES)]
    quantiles = activity.agg(
        *(approx_percentile(f, probabilities) for f in features)
    ).first()
    buckets = [
        search_sorted(f, sorted(set(edges))) for f, edges in zip(features, quantiles)
    ]
    return [
        floor(feature / _GRID_CELL_WIDTH) + bucket
        for feature, bucket in zip(features, buckets)
    ]


def _weighted_points(activity: DataFrame, features: list[Column]) -> DataFrame:
    centroid = array_to_vector(array(*(avg(feature) for feature in features)))
    cells = activity.groupBy(array(*_bin_features(activity, features)).alias("cell"))
    return checkpoint(cells.agg(centroid.alias("features"), count("*").alias("weight")))


def segment_customers(
    activity: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based k-means `segment` to each row of `customer_activity`.

    The model is fitted on grid cell centroids weighted by customer count. Every customer
    contributes, but the cost per iteration is bounded by the number of cells.
    """
    activity = checkpoint(activity)
    if activity.isEmpty():
        return activity.withColumn("segment", lit(0))
    scaled = activity.withColumn("point", array(*_standardize_features(activity)))
    features = [F.col("point")[i] for i in range(len(FEATURES))]
    points = _weighted_points(checkpoint(scaled.select("point")), features)
    if points.count() == 1:
        return activity.withColumn("segment", lit(0))
    kmeans = KMeans(k=num_segments, seed=seed, weightCol="weight", maxIter=100, tol=0.0)
    model = kmeans.setPredictionCol("segment").fit(points)
    vectorized = scaled.withColumn("features", array_to_vector(F.col("point")))
    return model.transform(vectorized).drop("point", "features")
