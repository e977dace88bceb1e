"""Queries that run individual pipeline steps so their output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tierlake.audits.reconciliation import count_rows_by_layer
from tierlake.functions.money import from_cents
from tierlake.functions.paths import build_partition_path
from tierlake.functions.text import to_json_record
from tierlake.operators.enrich import enrich
from tierlake.operators.measures import (
    gold_measures,
    gold_sort_order,
    measure_columns,
    sales_total_aggs,
)
from tierlake.operators.quality import (
    BAD_QUANTITY,
    UNKNOWN_CUSTOMER,
    UNKNOWN_PRODUCT,
    Rule,
    Validation,
    concat_reasons,
)
from tierlake.operators.stacking import union_with_label
from tierlake.plans.ingest import land
from tierlake.plans.pipeline import backfill
from tierlake.plans.silver import validate_latest_load
from tierlake.queries import shared_sql as sql
from tierlake.queries.inputs import (
    validate_all_loads,
    read_all_sales,
    create_lake_with_raw,
    create_scratch_lake,
)
from tierlake.schemas import (
    GOLD_SALES,
    INGEST_DATE,
    ORDERS,
    QUARANTINED_ORDERS,
    RAW_TABLES,
    REJECTION_REASONS,
    SILVER_SALES,
)
from tierlake.sources.extract import Extract
from tierlake.sources.raw import get_point_in_time_dimensions

_STORED_ORDER_COLUMNS = "order_id, customer_id, product_id, quantity, nullif(order_date, '') AS order_date, ingest_date"


def _rule_violations_sql(rule: Rule) -> str:
    columns = f"{sql.ORDER_COLUMNS}, ingest_date"
    return f"WITH {sql.ALL_LOADS_CTES} SELECT {columns} FROM checked WHERE {rule.name}"


def _get_rule_violations(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    extract = Extract(spark, data_dir)
    dimensions = (
        ()
        if rule is BAD_QUANTITY
        else get_point_in_time_dimensions(extract, attributes=())
    )
    return (
        Validation(extract.table(ORDERS.name), dimensions, [rule])
        .rejected()
        .drop(REJECTION_REASONS)
    )


BAD_QUANTITIES_SQL = _rule_violations_sql(BAD_QUANTITY)


def rule_non_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a quantity of zero or less. A null quantity passes the rule."""
    return _get_rule_violations(spark, data_dir, BAD_QUANTITY)


UNKNOWN_CUSTOMERS_SQL = _rule_violations_sql(UNKNOWN_CUSTOMER)


def rule_unknown_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose customer is missing from the snapshot as of their ingest date."""
    return _get_rule_violations(spark, data_dir, UNKNOWN_CUSTOMER)


UNKNOWN_PRODUCTS_SQL = _rule_violations_sql(UNKNOWN_PRODUCT)


def rule_unknown_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose product is missing from the snapshot as of their ingest date."""
    return _get_rule_violations(spark, data_dir, UNKNOWN_PRODUCT)


REJECTED_ORDERS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT {sql.ORDER_COLUMNS}, ingest_date, reasons AS rejection_reasons
    FROM checked WHERE rejected"""


def split_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rejected order across all loads, with its rejection reasons."""
    return (
        validate_all_loads(spark, data_dir)
        .rejected()
        .withColumn(REJECTION_REASONS, concat_reasons())
    )


VALID_ORDERS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES} SELECT {sql.ORDER_COLUMNS}, ingest_date FROM checked WHERE NOT rejected"""


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders from all loads that pass every rule, before any join fan-out."""
    return validate_all_loads(spark, data_dir).valid()


ORDERS_WITH_CUSTOMERS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT order_id, o.customer_id, product_id, quantity, order_date, o.ingest_date,
           nullif(name, '') AS name, nullif(city, '') AS city, nullif(state, '') AS state
    FROM dated o LEFT JOIN raw_customers c
      ON c.ingest_date = customers_date AND c.customer_id IS NOT DISTINCT FROM o.customer_id"""


def enrich_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to customer attributes as of their ingest date (null if unmatched)."""
    validation = validate_all_loads(spark, data_dir, "name", "city", "state")
    return enrich(validation.rows, [validation.dimensions["customer"]], "left")


ORDERS_WITH_PRODUCTS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT order_id, customer_id, o.product_id, quantity, order_date, o.ingest_date,
           nullif(name, '') AS name, nullif(category, '') AS category, price
    FROM dated o LEFT JOIN raw_products p
      ON p.ingest_date = products_date AND p.product_id IS NOT DISTINCT FROM o.product_id"""


def enrich_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to product attributes as of their ingest date (null if unmatched)."""
    validation = validate_all_loads(spark, data_dir, "name", "category", "price")
    return enrich(validation.rows, [validation.dimensions["product"]], "left")


LINE_TOTALS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT {sql.ORDER_COLUMNS}, ingest_date, price, quantity * price AS line_total FROM sales"""


def derive_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its price and unrounded line total."""
    return validate_all_loads(spark, data_dir, "price").sales()


TOTAL_SALES_SQL = (
    f"WITH {sql.ALL_LOADS_CTES} SELECT {sql.REVENUE} AS total_sales FROM sales"
)


def total_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, including sales excluded from Gold for a null state or category."""
    sales = validate_all_loads(spark, data_dir, "price").weighted_sales()
    return sales.agg(*sales_total_aggs(sales)).select(
        from_cents(col("cents")).alias("total_sales")
    )


MEASURES_PER_LOAD_SQL = f"""
    WITH {sql.ALL_LOADS_CTES} SELECT ingest_date, {sql.MEASURES} FROM sales GROUP BY ALL"""


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's average ticket, with the underlying revenue and order count."""
    sales = validate_all_loads(spark, data_dir, "price").weighted_sales()
    return (
        sales.groupBy(INGEST_DATE)
        .agg(*sales_total_aggs(sales))
        .select(INGEST_DATE, *measure_columns())
    )


SORTED_GOLD_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT ingest_date, state_code, category, {sql.MEASURES} FROM gold_sales
    GROUP BY ALL ORDER BY ingest_date, state_code, revenue DESC, category"""


def sort_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's Gold rows in output file order, without writing them."""
    gold = gold_measures(read_all_sales(spark, data_dir), INGEST_DATE)
    return gold.orderBy(INGEST_DATE, *gold_sort_order())


LATEST_INPUTS_SQL = """
    SELECT input, ingest_date, count(*) AS row_count
    FROM (SELECT 'order' AS input, ingest_date FROM raw_orders
          UNION ALL SELECT 'customer', ingest_date FROM raw_customers
          UNION ALL SELECT 'product', ingest_date FROM raw_products)
    GROUP BY input, ingest_date QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY input)"""


def latest_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest date and row count of the load and snapshots for the next daily run."""
    validation, _ = validate_latest_load(Extract(spark, data_dir))
    snapshots = {
        name: dimension.rows for name, dimension in validation.dimensions.items()
    }
    inputs = union_with_label("input", {"order": validation.rows, **snapshots})
    return inputs.groupBy("input", INGEST_DATE).agg(count("*").alias("row_count"))


STORED_ORDERS_SQL = f"SELECT {_STORED_ORDER_COLUMNS} FROM raw_orders"


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all loads as CSV and read them back as one table partitioned by ingest date."""
    return create_lake_with_raw(spark, data_dir, ORDERS).read(ORDERS)


RAW_AFTER_REDELIVERY_SQL = (
    f"SELECT {_STORED_ORDER_COLUMNS} FROM {sql.ORDERS_AFTER_REDELIVERY}"
)


def partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Raw orders after redelivered loads overwrite their original partitions."""
    lake = create_lake_with_raw(spark, data_dir, ORDERS)
    land(lake, ORDERS, Extract(spark, data_dir).table("redelivered_orders"))
    return lake.read(ORDERS)


LAYER_SIZES_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT count(*) AS raw_rows, count(*) FILTER (rejected) AS quarantine_rows,
           (SELECT count(*) FROM sales) AS silver_rows,
           (SELECT count(DISTINCT (ingest_date, state, category)) FROM gold_sales) AS gold_rows
    FROM checked"""


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all loads and return a single row with each layer's row count."""
    extract = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)
    backfill(lake, source=extract)
    layer_tables = {
        "quarantine": QUARANTINED_ORDERS,
        "silver": SILVER_SALES,
        "gold": GOLD_SALES,
    }
    layer_dfs = {name: lake.read(table) for name, table in layer_tables.items()}
    return count_rows_by_layer([], raw=extract.read(ORDERS), **layer_dfs)


LANDING_PLAN_SQL = """
    SELECT 'raw/' || feed || '/ingest_date=' || ingest_date || '/' AS folder, count(*) AS row_count
    FROM (SELECT 'orders' AS feed, ingest_date FROM raw_orders
          UNION ALL SELECT 'customers', ingest_date FROM raw_customers
          UNION ALL SELECT 'products', ingest_date FROM raw_products)
    GROUP BY ALL"""


def partition_path_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Raw partition paths that ingestion would overwrite, with row counts (dry run)."""
    extract = Extract(spark, data_dir)
    paths_by_table = {
        table.name: extract.read(table).select(
            build_partition_path(table, col(INGEST_DATE)).alias("folder")
        )
        for table in RAW_TABLES
    }
    return (
        union_with_label("table_name", paths_by_table)
        .groupBy("folder")
        .agg(count("*").alias("row_count"))
    )


REJECTS_AS_JSON_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT ingest_date, to_json(struct_pack(
               {sql.ORDER_COLUMNS}, rejection_reasons := string_split(reasons, '|')))::VARCHAR
           AS record
    FROM checked WHERE rejected"""


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each rejected order as a JSON quarantine record, ready to send back upstream."""
    rejected = validate_all_loads(spark, data_dir).rejected()
    return rejected.select(
        INGEST_DATE, to_json_record(QUARANTINED_ORDERS.columns).alias("record")
    )
