"""Machine learning jobs that run on the extract."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierlake.functions.dates import today
from tierlake.models import categories, duplicates, forecast, prices, repairs, segments
from tierlake.queries.inputs import validate_all_loads
from tierlake.schemas import CUSTOMERS, INGEST_DATE, ORDERS, PRODUCTS
from tierlake.sources.extract import Extract


def _latest_load_date(spark: SparkSession, data_dir: str) -> str:
    return max(Extract(spark, data_dir).dates(ORDERS), default=today())


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that refer to the same person across snapshots (entity resolution)."""
    return duplicates.cluster_duplicate_customers(
        Extract(spark, data_dir).table(CUSTOMERS.name)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers within each product category, for every snapshot."""
    outliers = prices.detect_price_outliers(
        Extract(spark, data_dir).table(PRODUCTS.name)
    )
    return outliers.select(
        INGEST_DATE, "category", "product_id", "price", "removed_in", "typical_price"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to five segments by recency, frequency and monetary value (RFM)."""
    sales = validate_all_loads(spark, data_dir, "price").weighted_sales()
    activity = segments.customer_activity(sales, _latest_load_date(spark, data_dir))
    return segments.segment_customers(activity)


def fill_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product in the latest snapshot and impute missing ones."""
    extract = Extract(spark, data_dir)
    is_latest_snapshot = col(INGEST_DATE).isin(extract.dates(PRODUCTS)[-1:])
    products = extract.table(PRODUCTS.name).filter(is_latest_snapshot)
    return categories.fill_categories(
        products.select("product_id", "name", "price", "category")
    )


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each state's daily sales forecast, holding out the last four weeks."""
    latest_load_date = datetime.date.fromisoformat(_latest_load_date(spark, data_dir))
    cutoff = latest_load_date - datetime.timedelta(days=forecast.HORIZON_DAYS)
    sales = validate_all_loads(spark, data_dir, "state").weighted_sales()
    return forecast.forecast_sales(sales, cutoff.isoformat())


def suggest_orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a valid ID for each order rejected for an unknown foreign key, if unambiguous."""
    validation = validate_all_loads(spark, data_dir)
    return repairs.suggest_repairs(
        validation.rejected(), validation.valid(), *validation.dimensions.values()
    )
