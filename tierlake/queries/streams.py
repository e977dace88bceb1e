"""Queries that replay the extract through streaming jobs, restarting from a checkpoint mid-run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierlake.queries import shared_sql as sql
from tierlake.queries.inputs import (
    GOLD_ATTRIBUTES,
    create_scratch_lake,
    read_raw_tables,
)
from tierlake.schemas import CUSTOMERS, ORDERS, Table
from tierlake.sources.extract import Extract
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import get_latest_dimensions
from tierlake.streaming.daily import DailyOrdersStream
from tierlake.streaming.dedup import DistinctOrdersStream
from tierlake.streaming.job import StreamingJob, replay_history
from tierlake.streaming.silver import SilverStream
from tierlake.streaming.totals import CurrentOrdersStream, GoldStream, QualityStream
from tierlake.streaming.waiting import LateArrivingCustomerStream

# Parquet sources are faster to read than Raw CSV and distinguish empty strings from nulls.
_ORDER_INBOX = replace(ORDERS, path="inbox/orders", format="parquet")
_CUSTOMER_INBOX = replace(CUSTOMERS, path="inbox/customers", format="parquet")


def _run_streaming_job(
    extract: Extract,
    job_factory: Callable[[DataLake, DataFrame], StreamingJob],
    source_table: Table = _ORDER_INBOX,
) -> DataFrame:
    lake = create_scratch_lake(extract.spark)
    return replay_history(
        job_factory(lake, lake.stream(source_table)),
        read_raw_tables(extract, source_table),
    )


ALL_SILVER_SQL = f"WITH {sql.ALL_LOADS_CTES} SELECT {sql.SILVER_COLUMNS} FROM sales"


def stream_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and enrich Raw order files as they land, and return the resulting Silver table."""
    extract = Extract(spark, data_dir)
    return _run_streaming_job(extract, partial(SilverStream, snapshots=extract), ORDERS)


REASON_COUNTS_SQL = f"""
    WITH {sql.build_layer_ctes(newest_snapshots=True)}
    SELECT ingest_date, reasons AS rejection_reasons, count(*) AS order_rows
    FROM checked GROUP BY ALL"""


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order counts by load and set of rejection reasons, using the latest snapshots."""
    extract = Extract(spark, data_dir)
    dimensions = get_latest_dimensions(extract, attributes=())
    return _run_streaming_job(extract, partial(QualityStream, dimensions=dimensions))


GOLD_BY_LATEST_SNAPSHOTS_SQL = f"""
    WITH {sql.build_layer_ctes(newest_snapshots=True)}
    SELECT state_code, category, {sql.MEASURES} FROM gold_sales GROUP BY ALL"""


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream measures by state and category, validated and priced against the latest snapshots."""
    extract = Extract(spark, data_dir)
    dimensions = get_latest_dimensions(extract, GOLD_ATTRIBUTES)
    return _run_streaming_job(extract, partial(GoldStream, dimensions=dimensions))


DISTINCT_ORDERS_SQL = f"SELECT DISTINCT {sql.ORDER_COLUMNS} FROM raw_orders"


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the order stream and return the remaining orders."""
    return _run_streaming_job(Extract(spark, data_dir), DistinctOrdersStream)


DAILY_ORDERS_SQL = f"""
    SELECT {sql.parse_strict_date("order_date")} AS order_day, count(*) AS order_rows,
           coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS items,
           count(*) FILTER (quantity <= 0) AS bad_quantity, max(ingest_date) AS last_load
    FROM raw_orders WHERE ingest_date::DATE - order_day BETWEEN 0 AND 180 GROUP BY ALL"""


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts per order date, accepting orders that arrive up to 180 days late."""
    return _run_streaming_job(Extract(spark, data_dir), DailyOrdersStream)


CURRENT_PRODUCT_TOTALS_SQL = f"""
    SELECT product_id, count(*) AS order_count, sum(quantity)::BIGINT AS items_sold
    FROM {sql.CURRENT_ORDERS} WHERE quantity > 0 GROUP BY ALL"""


def stream_current_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream totals per product, counting only the latest version of each order."""
    return _run_streaming_job(Extract(spark, data_dir), CurrentOrdersStream)


PENDING_ORDERS_SQL = f"""
    WITH first_listings AS (
        SELECT customer_id, min(ingest_date) AS listed_on FROM raw_customers GROUP BY ALL),
    dates AS (SELECT ingest_date FROM raw_orders UNION SELECT ingest_date FROM raw_customers)
    SELECT {sql.ORDER_COLUMNS}, ingest_date,
           CASE WHEN listed_on::DATE - ingest_date::DATE <= 60 THEN listed_on END AS released_on,
           CASE WHEN released_on IS NOT NULL THEN 'released'
                WHEN (SELECT max(ingest_date) FROM dates)::DATE - ingest_date::DATE > 60
                THEN 'expired' ELSE 'waiting' END AS status
    FROM raw_orders LEFT JOIN first_listings USING (customer_id)
    WHERE customer_id IS NOT NULL AND coalesce(listed_on > ingest_date, true)"""


def stream_await_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of orders that arrived before their customer, with a 60-day timeout."""
    lake = create_scratch_lake(spark)
    job = LateArrivingCustomerStream(
        lake, lake.stream(_ORDER_INBOX), lake.stream(_CUSTOMER_INBOX)
    )
    return replay_history(
        job, read_raw_tables(Extract(spark, data_dir), _ORDER_INBOX, _CUSTOMER_INBOX)
    )
