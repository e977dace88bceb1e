"""Queries that generate synthetic tables sized to the extract and inject faults into its orders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierlake.audits.reconciliation import summarize_lake_counts
from tierlake.audits.rejects import run_fault_injection
from tierlake.functions.dates import today
from tierlake.operators import synthetic
from tierlake.plans.ingest import ingest_generated_orders, land_partition
from tierlake.plans.pipeline import simulate_lake
from tierlake.queries.inputs import create_scratch_lake
from tierlake.schemas import CUSTOMERS, INGEST_DATE, ORDERS, PRODUCTS, RAW_TABLES, Table
from tierlake.session import generate_unique_name
from tierlake.sources.extract import Extract
from tierlake.sources.raw import get_latest_dimensions

log = logging.getLogger(__name__)


def _land_and_read(table: Table, df: DataFrame) -> DataFrame:
    lake = create_scratch_lake(df.sparkSession)
    land_partition(lake, table, df, today())
    return lake.read(table).select(table.columns)


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and land synthetic customers, matching the extract's customer row count."""
    row_count = Extract(spark, data_dir).table(CUSTOMERS.name).count()
    return _land_and_read(CUSTOMERS, synthetic.generate_customers(spark, row_count))


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and land synthetic products, matching the extract's product row count."""
    row_count = Extract(spark, data_dir).table(PRODUCTS.name).count()
    return _land_and_read(PRODUCTS, synthetic.generate_products(spark, row_count))


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and land as many orders as the extract has, using the default fault rates."""
    extract = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)
    row_counts = (
        extract.table(table.name).count() for table in (ORDERS, CUSTOMERS, PRODUCTS)
    )
    fault_counts = ingest_generated_orders(
        lake, *row_counts, max(extract.dates(ORDERS), default=today())
    )
    log.info("Generated %s", fault_counts.first().asDict())
    return lake.read(ORDERS).select(ORDERS.columns)


def inject_bad_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, with a negative `new_quantity` injected into a random 5%."""
    return synthetic.inject_bad_quantity(Extract(spark, data_dir).table(ORDERS.name))


def inject_orphan_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, with one foreign key set above the maximum known ID in a random 8%."""
    extract = Extract(spark, data_dir)
    return synthetic.inject_orphan_key(
        extract.table(ORDERS.name),
        synthetic.get_max_id(extract.table(CUSTOMERS.name), "customer_id"),
        synthetic.get_max_id(extract.table(PRODUCTS.name), "product_id"),
    )


def injected_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults into valid orders and report whether the rules detect exactly those faults."""
    extract = Extract(spark, data_dir)
    return run_fault_injection(
        extract.table(ORDERS.name), *get_latest_dimensions(extract, attributes=())
    )


def job_simulate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run synthetic tables, sized to the extract and with high fault rates, through every layer."""
    extract = Extract(spark, data_dir)
    database = generate_unique_name("sales")
    row_counts = (extract.table(table.name).count() for table in RAW_TABLES)
    ingest_date = max(extract.dates(ORDERS), default=today())
    fault_counts, reconciliation = simulate_lake(
        create_scratch_lake(spark),
        database,
        *row_counts,
        ingest_date,
        quantity_rate=0.1,
        key_rate=0.2,
    )
    log.info(
        "Planted %s and found %s",
        fault_counts.first().asDict(),
        reconciliation.first().asDict(),
    )
    return summarize_lake_counts(spark, database).select(
        lit(ingest_date).alias(INGEST_DATE), "*"
    )
