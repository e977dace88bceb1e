"""Queries for catalog publishing and cross-layer reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StringType

from tierlake.audits.reconciliation import (
    file_lineage,
    reconcile_orders,
    reconcile_revenue,
    reconcile_tables,
    count_catalog_rows,
)
from tierlake.operators.quality import Validation, concat_reasons
from tierlake.plans.gold import silver_to_gold, write_gold
from tierlake.plans.silver import (
    raw_to_silver,
    validate_loads,
    write_quarantine,
    write_silver,
    write_validated,
)
from tierlake.queries import shared_sql as sql
from tierlake.queries.inputs import create_lake_with_raw, create_scratch_lake
from tierlake.schemas import (
    GOLD_SALES,
    INGEST_DATE,
    ORDERS,
    QUARANTINED_ORDERS,
    REJECTION_REASONS,
    SILVER_SALES,
    build_schema,
)
from tierlake.session import generate_unique_name
from tierlake.sources.catalog import (
    create_database,
    publish_tables,
    get_results_dir,
    run_statement,
)
from tierlake.sources.extract import Extract
from tierlake.sources.filesystem import HadoopFileSystem
from tierlake.sources.lake import READ_OPTIONS
from tierlake.sources.raw import get_point_in_time_dimensions
from tierlake.sources.registration import quote_identifier

PUBLISHED_ROWS_SQL = f"""
    WITH {sql.LATEST_LOAD_CTES}
    SELECT table_name, ingest_date, count(*) AS row_count
    FROM (SELECT 'raw_customers' AS table_name, ingest_date FROM raw_customers
          UNION ALL SELECT 'raw_products', ingest_date FROM raw_products
          UNION ALL SELECT 'raw_orders', ingest_date FROM raw_orders
          UNION ALL SELECT 'quarantine_orders', ingest_date FROM checked WHERE rejected
          UNION ALL SELECT 'silver_sales', ingest_date FROM sales
          UNION ALL SELECT 'gold_sales', ingest_date FROM gold_sales
                    GROUP BY ingest_date, state, category)
    GROUP BY ALL"""


def job_publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, register all six tables and count rows per date through the catalog."""
    lake = create_lake_with_raw(spark, data_dir)
    database = generate_unique_name("sales")
    raw_to_silver(lake)
    silver_to_gold(lake)
    publish_tables(lake, database)
    return count_catalog_rows(spark, database)


LAYER_BALANCE_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT count(*) AS raw_rows, (SELECT count(*) FROM sales) AS silver_rows,
           count(*) FILTER (rejected) AS quarantine_rows,
           (SELECT count(*) FROM sales) + quarantine_rows AS accounted_rows,
           raw_rows = (SELECT count(*) FROM sales) + quarantine_rows AS balanced
    FROM checked"""


def job_reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process and publish all loads, then reconcile Raw row counts with Silver plus quarantine."""
    lake = create_lake_with_raw(spark, data_dir)
    database = generate_unique_name("sales")
    dates = lake.dates(ORDERS)
    write_validated(lake, validate_loads(lake, dates), dates)
    publish_tables(lake, database, [ORDERS, QUARANTINED_ORDERS, SILVER_SALES])
    return reconcile_tables(spark, database, get_results_dir(lake))


def job_file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and register the orders, then return each with its source file path and size."""
    database = generate_unique_name("sales")
    publish_tables(create_lake_with_raw(spark, data_dir, ORDERS), database, [ORDERS])
    return file_lineage(spark, database)


def limit_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of 20 arbitrary rows from the file lineage audit."""
    database = generate_unique_name("sales")
    publish_tables(create_lake_with_raw(spark, data_dir, ORDERS), database, [ORDERS])
    return file_lineage(spark, database, preview=True)


NET_QUANTITIES_SQL = """
    SELECT ingest_date, product_id, count(*) AS order_rows,
           CAST(sum(quantity) AS BIGINT) AS net_quantity
    FROM raw_orders GROUP BY ingest_date, product_id"""


def sql_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by load and product with `run_statement` and read back the stored result."""
    lake = create_scratch_lake(spark)
    database = generate_unique_name("sales")
    create_database(lake, database)
    path = Extract(spark, data_dir).path(ORDERS.name)
    spark.catalog.createTable(
        quote_identifier(database, ORDERS.name),
        HadoopFileSystem(spark, path).qualified(path),
        "parquet",
        ORDERS.folder_schema,
    )
    execution = run_statement(
        spark, NET_QUANTITIES_SQL, get_results_dir(lake), database
    )
    return spark.read.parquet(execution.result_path)


UNBALANCED_ORDERS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT ingest_date, {sql.ORDER_COLUMNS},
           count(*) FILTER (layer = 'raw') AS raw_rows,
           count(*) FILTER (layer = 'silver') AS silver_rows,
           count(*) FILTER (layer = 'quarantine') AS quarantine_rows,
           silver_rows + quarantine_rows - raw_rows AS surplus
    FROM (SELECT 'raw' AS layer, ingest_date, {sql.ORDER_COLUMNS} FROM raw_orders
          UNION ALL SELECT 'silver', ingest_date, {sql.ORDER_COLUMNS} FROM sales
          UNION ALL SELECT 'quarantine', ingest_date, {sql.ORDER_COLUMNS}
                    FROM checked WHERE rejected)
    GROUP BY ingest_date, {sql.ORDER_COLUMNS} HAVING surplus <> 0"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and the quarantine, then return orders duplicated or missing relative to Raw."""
    source = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)
    orders_df = source.table(ORDERS.name)
    write_validated(
        lake,
        Validation(orders_df, get_point_in_time_dimensions(source)),
        source.dates(ORDERS),
    )
    return reconcile_orders(
        orders_df, lake.read(SILVER_SALES), lake.read(QUARANTINED_ORDERS)
    )


REVENUE_BALANCE_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT ingest_date, {sql.REVENUE} AS silver_revenue,
           (SELECT {sql.REVENUE} FROM gold_sales g WHERE g.ingest_date = s.ingest_date)
               AS gold_revenue,
           coalesce({sql.cents_to_amount("sum(cents) FILTER (state IS NULL)")}, 0) AS no_state_revenue,
           coalesce({sql.cents_to_amount("sum(cents) FILTER (state IS NOT NULL AND category IS NULL)")}, 0)
               AS no_category_revenue,
           count(*) - count(cents) AS unpriced_rows
    FROM sales s GROUP BY ingest_date"""


def reconcile_gold_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and Gold, then break down the revenue difference between them for each load."""
    source = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)
    dates = source.dates(ORDERS)
    write_silver(lake, validate_loads(source, dates).sales(), dates)
    write_gold(lake, dates)
    return reconcile_revenue(lake.read(SILVER_SALES), lake.read(GOLD_SALES))


EXPORTED_QUARANTINE_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT order_id, customer_id, product_id, quantity, nullif(order_date, '') AS order_date,
           ingest_date, to_json(string_split(reasons, '|'))::VARCHAR AS reasons_field,
           reasons AS rejection_reasons
    FROM checked WHERE rejected"""


def sql_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quarantine table to CSV, including rejection reason arrays, and read it back."""
    source = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)
    database = generate_unique_name("sales")
    dates = source.dates(ORDERS)
    write_quarantine(lake, validate_loads(source, dates), dates)
    publish_tables(lake, database, [QUARANTINED_ORDERS])
    statement = f"SELECT * FROM {QUARANTINED_ORDERS.name}"
    execution = run_statement(
        spark, statement, get_results_dir(lake), database, result_format="csv"
    )

    csv_schema = build_schema(
        *ORDERS.schema, rejection_reasons=StringType(), data=StringType()
    )
    exported_df = (
        spark.read.schema(csv_schema)
        .options(**READ_OPTIONS["csv"])
        .csv(execution.result_path)
    )
    return (
        exported_df.select(
            *ORDERS.columns,
            col(QUARANTINED_ORDERS.folder_key).alias(INGEST_DATE),
            REJECTION_REASONS,
        )
        .withColumnRenamed(REJECTION_REASONS, "reasons_field")
        .withColumn(REJECTION_REASONS, from_json("reasons_field", "array<string>"))
        .withColumn(REJECTION_REASONS, concat_reasons())
    )
