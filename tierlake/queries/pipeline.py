"""Pipeline jobs that each run in a scratch lake and return results read from their output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierlake.audits.reconciliation import load_report
from tierlake.audits.rejects import summarize_stored_outcomes
from tierlake.operators.quality import ForeignKeyRule, ValueRule, concat_reasons
from tierlake.plans.erasure import erase_customers
from tierlake.plans.gold import silver_to_gold
from tierlake.plans.ingest import ingest, raw_inventory
from tierlake.plans.pipeline import (
    backfill,
    run_pipeline,
    report_loads,
    reprocess_redelivered_loads,
)
from tierlake.plans.replay import replay_quarantine
from tierlake.plans.silver import (
    raw_to_silver,
    validate_loads,
    validate_latest_load,
    write_gated,
    write_quarantine,
    write_validated,
)
from tierlake.queries import shared_sql as sql
from tierlake.queries.inputs import (
    create_lake_with_raw,
    create_scratch_lake,
    read_raw_tables,
)
from tierlake.schemas import (
    CUSTOMERS,
    GOLD_SALES,
    INGEST_DATE,
    ORDERS,
    QUARANTINED_ORDERS,
    RAW_TABLES,
    REJECTION_REASONS,
    SILVER_SALES,
)
from tierlake.session import generate_unique_name
from tierlake.sources.catalog import publish_tables, read_catalog_table
from tierlake.sources.extract import Extract
from tierlake.sources.lake import DataLake

log = logging.getLogger(__name__)


def _create_lake_with_latest_raw(spark: SparkSession, data_dir: str) -> DataLake:
    extract = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)
    ingest(
        lake,
        {table: extract.read(table, extract.dates(table)[-1:]) for table in RAW_TABLES},
    )
    return lake


RAW_INVENTORY_SQL = """
    SELECT table_name, ingest_date, count(*) AS row_count, count(*) - count(id) AS null_ids,
           count(DISTINCT id) AS distinct_ids
    FROM (SELECT 'customers' AS table_name, ingest_date, customer_id AS id FROM raw_customers
          UNION ALL SELECT 'products', ingest_date, product_id FROM raw_products
          UNION ALL SELECT 'orders', ingest_date, order_id FROM raw_orders)
    GROUP BY ALL"""


def job_ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three Raw tables as date-partitioned CSV and return counts per partition."""
    return raw_inventory(create_lake_with_raw(spark, data_dir))


LATEST_SILVER_SQL = (
    f"WITH {sql.LATEST_LOAD_CTES} SELECT {sql.SILVER_COLUMNS} FROM sales"
)


def job_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and enrich the latest Raw load, log its report, and return the Silver table."""
    lake = _create_lake_with_latest_raw(spark, data_dir)
    log.info("Raw to Silver: %s", raw_to_silver(lake).first().asDict())
    return lake.read(SILVER_SALES)


LATEST_QUARANTINE_SQL = f"""
    WITH {sql.LATEST_LOAD_CTES}
    SELECT order_id, customer_id, product_id, quantity, nullif(order_date, '') AS order_date,
           reasons AS rejection_reasons, ingest_date
    FROM checked WHERE rejected"""


def job_quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest Raw load's rejected orders as JSON and read them back with their reasons."""
    lake = _create_lake_with_latest_raw(spark, data_dir)
    validation, ingest_date = validate_latest_load(lake)
    write_quarantine(lake, validation, [ingest_date])
    return lake.read(QUARANTINED_ORDERS).withColumn(REJECTION_REASONS, concat_reasons())


LATEST_GOLD_SQL = f"""
    WITH {sql.LATEST_LOAD_CTES}
    SELECT state_code, category, {sql.MEASURES}, ingest_date FROM gold_sales GROUP BY ALL"""


def job_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest load to Silver, aggregate it, and return the Gold table."""
    lake = create_scratch_lake(spark)
    raw_to_silver(lake, Extract(spark, data_dir))
    return silver_to_gold(lake)


RUN_REPORT_SQL = f"""
    WITH {sql.LATEST_LOAD_CTES}, {sql.LOAD_COUNTS_CTE}
    SELECT ingest_date, customers_date, products_date, count(*) AS orders_read,
           {sql.FAILURE_COUNTS}, quarantine_rows AS rejected, raw_rows - quarantine_rows AS valid,
           silver_rows, total_sales, gold_rows,
           raw_rows = silver_rows + quarantine_rows AS balanced
    FROM checked JOIN load_counts USING (ingest_date) GROUP BY ALL"""


def job_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from ingestion to audit and return the single-row run report."""
    return run_pipeline(
        create_scratch_lake(spark),
        generate_unique_name("sales"),
        read_raw_tables(Extract(spark, data_dir)),
    )


GOLD_HISTORY_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT ingest_date, state_code, category, {sql.MEASURES} FROM gold_sales GROUP BY ALL"""


def job_backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all loads using point-in-time snapshots and return the full Gold table."""
    lake = create_scratch_lake(spark)
    backfill(lake, source=Extract(spark, data_dir))
    return lake.read(GOLD_SALES).select(INGEST_DATE, *GOLD_SALES.columns)


LOADS_AFTER_REDELIVERY_SQL = f"""
    WITH {sql.build_layer_ctes(sql.ORDERS_AFTER_REDELIVERY)}, {sql.LOAD_COUNTS_CTE}
    SELECT ingest_date, ingest_date IN (SELECT ingest_date FROM redelivered_orders) AS redelivered,
           raw_rows, silver_rows, quarantine_rows, total_sales
    FROM load_counts"""


def job_rerun_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all loads, reprocess redelivered ones, and count catalog table rows per date."""
    lake = create_lake_with_raw(spark, data_dir)
    database = generate_unique_name("sales")
    backfill(lake)
    publish_tables(lake, database)
    redelivered_dates = reprocess_redelivered_loads(
        lake, Extract(spark, data_dir).table("redelivered_orders")
    )
    layers = (
        read_catalog_table(spark, database, table)
        for table in (ORDERS, SILVER_SALES, QUARANTINED_ORDERS)
    )
    return load_report(*layers, keys=[INGEST_DATE]).select(
        INGEST_DATE,
        col(INGEST_DATE).isin(redelivered_dates).alias("redelivered"),
        col("orders_read").alias("raw_rows"),
        "silver_rows",
        col("rejected").alias("quarantine_rows"),
        "total_sales",
    )


GATED_LOADS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}, {sql.LOAD_COUNTS_CTE}
    SELECT ingest_date, raw_rows AS orders_read, quarantine_rows AS rejected,
           CASE WHEN quarantine_rows * 5 > raw_rows THEN 'held' ELSE 'published' END AS status,
           CASE WHEN status = 'held' THEN 0 ELSE load_counts.silver_rows END AS silver_rows
    FROM load_counts"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver only for loads with a reject rate of at most 20%; return each load's status."""
    extract = Extract(spark, data_dir)
    dates = extract.dates(ORDERS)
    return write_gated(
        create_scratch_lake(spark), validate_loads(extract, dates), dates
    )


RELEASED_SALES_SQL = f"""
    WITH rejects AS (
        WITH {sql.ALL_LOADS_CTES} SELECT {sql.ORDER_COLUMNS}, ingest_date FROM checked WHERE rejected),
    {sql.build_layer_ctes("rejects", newest_snapshots=True)}
    SELECT {sql.SILVER_COLUMNS} FROM sales"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all loads, then move to Silver the rejects that pass against the latest snapshots."""
    extract = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)
    dates = extract.dates(ORDERS)
    write_validated(lake, validate_loads(extract, dates), dates)
    return replay_quarantine(lake, extract)


STRICT_RULES = (
    ValueRule("no_quantity", "no_quantity", "quantity IS NULL OR quantity <= 0"),
    ForeignKeyRule("unknown_product", "unknown_product", "product"),
    ValueRule(
        "bad_date",
        "bad_date",
        """(length(order_date) = 10 AND order_date RLIKE '^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}'
            AND try_cast(order_date AS DATE) <= CAST(ingest_date AS DATE)) IS NOT TRUE""",
    ),
)

STRICT_OUTCOMES_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    judged AS (
        SELECT *, concat_ws('|',
            CASE WHEN coalesce(quantity, 0) <= 0 THEN 'no_quantity' END,
            CASE WHEN unknown_product THEN 'unknown_product' END,
            CASE WHEN coalesce({sql.parse_strict_date("order_date")} > ingest_date::DATE, true)
                 THEN 'bad_date' END) AS rejection_reasons
        FROM flagged)
    SELECT ingest_date, rejection_reasons, count(*) AS row_count, NULL::DOUBLE AS total_sales
    FROM judged WHERE rejection_reasons <> '' GROUP BY ingest_date, rejection_reasons
    UNION ALL
    SELECT ingest_date, '', count(*), {sql.REVENUE}
    FROM (SELECT o.ingest_date, quantity::HUGEINT * round(p.price * 100)::HUGEINT AS cents
          FROM judged o
          JOIN raw_products p
            ON p.ingest_date = products_date AND p.product_id IS NOT DISTINCT FROM o.product_id
          LEFT JOIN raw_customers c
            ON c.ingest_date = customers_date AND c.customer_id IS NOT DISTINCT FROM o.customer_id
          WHERE rejection_reasons = '')
    GROUP BY ingest_date"""


def job_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all loads with rules that check quantity, product and date, but not the customer."""
    extract = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)
    dates = backfill(lake, source=extract, rules=STRICT_RULES)
    for report in report_loads(lake, dates, extract, STRICT_RULES).collect():
        log.info("Processed %s", report.asDict())
    return summarize_stored_outcomes(
        lake.read(SILVER_SALES), lake.read(QUARANTINED_ORDERS)
    )


LAYERS_AFTER_ERASURE_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    departed AS (
        SELECT customer_id, true AS erased FROM raw_customers GROUP BY customer_id
        HAVING max(ingest_date) < (SELECT max(ingest_date) FROM raw_customers))
    SELECT table_name, ingest_date, count(*) AS row_count, count(erased) AS erased_rows,
           count(*) FILTER (erased IS NULL AND name <> '') AS with_name,
           count(*) FILTER (erased IS NULL AND city <> '') AS with_city,
           CASE WHEN table_name = 'silver_sales' THEN {sql.REVENUE} END AS total_sales
    FROM (SELECT 'silver_sales' AS table_name, ingest_date, customer_id, name_customer AS name,
                 city, cents FROM sales
          UNION ALL SELECT 'raw_customers', ingest_date, customer_id, name, city, NULL
                    FROM raw_customers)
    LEFT JOIN departed USING (customer_id) GROUP BY table_name, ingest_date"""


def job_erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, then erase the PII of customers absent from the latest snapshot."""
    lake = create_lake_with_raw(spark, data_dir)
    dates = lake.dates(ORDERS)
    write_validated(lake, validate_loads(lake, dates), dates)
    last_seen_df = (
        lake.read(CUSTOMERS)
        .groupBy("customer_id")
        .agg(F.max(INGEST_DATE).alias("until"))
    )
    return erase_customers(
        lake, last_seen_df.filter(~col("until").isin(lake.dates(CUSTOMERS)[-1:]))
    )
