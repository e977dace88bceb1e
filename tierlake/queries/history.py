"""Queries that build current-state tables and change histories from loads and snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierlake.operators.versions import PRODUCT_PRECEDENCE, diff_snapshots
from tierlake.plans.current import merge_customers, merge_orders, write_customer_history
from tierlake.queries import shared_sql as sql
from tierlake.queries.inputs import create_scratch_lake
from tierlake.schemas import CUSTOMERS, INGEST_DATE, ORDERS, PRODUCTS, Table
from tierlake.sources.extract import Extract
from tierlake.sources.lake import DataLake

_DEDUPLICATED_CUSTOMERS_SQL = """(
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingest_date
        ORDER BY name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) = 1)"""


def _load_then_merge(
    extract: Extract, table: Table, merge_fn: Callable[[DataLake, DataFrame], DataFrame]
) -> DataFrame:
    """Initialize the target table from the earliest ingest date, then upsert all later dates."""
    lake = create_scratch_lake(extract.spark)
    source_df = extract.table(table.name)
    is_initial_load = col(INGEST_DATE).isin(extract.dates(table)[:1])
    merge_fn(lake, source_df.filter(is_initial_load))
    return merge_fn(lake, source_df.filter(~is_initial_load))


CURRENT_ORDERS_SQL = f"""
    SELECT {sql.ORDER_COLUMNS},
           (SELECT min(ingest_date) FROM raw_orders r WHERE r.order_id = o.order_id) AS first_load,
           ingest_date AS last_load
    FROM {sql.CURRENT_ORDERS} o"""


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads into a table that holds the latest version of each order."""
    return _load_then_merge(Extract(spark, data_dir), ORDERS, merge_orders)


CURRENT_CUSTOMERS_SQL = f"""
    SELECT customer_id, name, city, state,
           min(ingest_date) OVER (PARTITION BY customer_id) AS first_listed,
           ingest_date AS last_listed,
           ingest_date = (SELECT max(ingest_date) FROM raw_customers) AS active
    FROM {_DEDUPLICATED_CUSTOMERS_SQL}
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY customer_id)"""


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into a table with one row per customer, including inactive ones."""
    return _load_then_merge(Extract(spark, data_dir), CUSTOMERS, merge_customers)


CUSTOMER_VERSIONS_SQL = f"""
    WITH calendar AS (
        SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS place,
               lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date
        FROM raw_customers GROUP BY ingest_date),
    runs AS (
        SELECT *, place - row_number() OVER (
            PARTITION BY customer_id, name, city, state ORDER BY place) AS run
        FROM {_DEDUPLICATED_CUSTOMERS_SQL} JOIN calendar USING (ingest_date))
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY min(place))::INT AS version,
           name, city, state, min(ingest_date) AS valid_from,
           last(next_date ORDER BY place) AS valid_to
    FROM runs GROUP BY customer_id, name, city, state, run"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history, with a validity period for each version."""
    return write_customer_history(
        create_scratch_lake(spark), Extract(spark, data_dir).table(CUSTOMERS.name)
    )


PRODUCT_CHANGES_SQL = """
    WITH calendar AS (
        SELECT ingest_date, lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date
        FROM raw_products GROUP BY ingest_date),
    listed AS (
        SELECT * FROM raw_products JOIN calendar USING (ingest_date) WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_id, ingest_date
            ORDER BY price DESC NULLS LAST, category DESC NULLS LAST, name DESC NULLS LAST) = 1)
    SELECT coalesce(n.ingest_date, o.next_date) AS ingest_date,
           coalesce(n.product_id, o.product_id) AS product_id,
           CASE WHEN o.product_id IS NULL THEN 'insert' WHEN n.product_id IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           o.name AS old_name, n.name AS new_name, o.category AS old_category,
           n.category AS new_category, o.price AS old_price, n.price AS new_price
    FROM listed o FULL JOIN listed n ON n.product_id = o.product_id AND n.ingest_date = o.next_date
    WHERE coalesce(n.ingest_date, o.next_date) > (SELECT min(ingest_date) FROM calendar)
      AND (o.product_id, o.name, o.category, o.price)
          IS DISTINCT FROM (n.product_id, n.name, n.category, n.price)"""


def product_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive product snapshots."""
    extract = Extract(spark, data_dir)
    return diff_snapshots(
        extract.table(PRODUCTS.name),
        "product_id",
        PRODUCT_PRECEDENCE,
        extract.dates(PRODUCTS),
    )
