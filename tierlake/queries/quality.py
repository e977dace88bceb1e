"""Read-only data quality reports over all loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierlake.audits import keys, profiles, rejects
from tierlake.operators.dimensions import Dimension
from tierlake.operators.quality import is_rejected, concat_reasons
from tierlake.operators.stacking import union_with_label
from tierlake.queries import shared_sql as sql
from tierlake.queries.inputs import validate_all_loads
from tierlake.schemas import (
    CUSTOMERS,
    INGEST_DATE,
    ORDERS,
    PRODUCTS,
    RAW_TABLES,
    REJECTION_REASONS,
)
from tierlake.sources.extract import Extract
from tierlake.sources.raw import get_point_in_time_dimensions

_DIMENSION_IDS_CTE = """
    listed AS (
        SELECT 'customer' AS dimension, ingest_date, customer_id AS id,
               name, city AS detail, state AS label, NULL::DOUBLE AS price FROM raw_customers
        UNION ALL
        SELECT 'product', ingest_date, product_id, name, NULL, category, price FROM raw_products),
    newest AS (
        SELECT * FROM listed
        QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY dimension))"""


def _audit_dimensions(
    extract: Extract,
    audit_fn: Callable[[DataFrame, Dimension], DataFrame],
    dimensions: Sequence[Dimension] | None = None,
) -> DataFrame:
    orders = extract.table(ORDERS.name)
    dimensions = dimensions or get_point_in_time_dimensions(extract, attributes=())
    return union_with_label(
        "dimension", {dim.name: audit_fn(orders, dim) for dim in dimensions}
    )


TAGGED_ORDERS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT {sql.ORDER_COLUMNS}, ingest_date, reasons AS rejection_reasons, NOT rejected AS valid
    FROM checked"""


def tag_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the validation rules and return every order with its rejection reasons."""
    tagged = validate_all_loads(spark, data_dir).tagged()
    return tagged.withColumns(
        {REJECTION_REASONS: concat_reasons(), "valid": ~is_rejected()}
    )


QUALITY_PER_LOAD_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT ingest_date, count(*) AS orders_read, {sql.FAILURE_COUNTS},
           count(*) FILTER (contains(reasons, '|')) AS multi_reason,
           count(*) FILTER (rejected) AS rejected, count(*) FILTER (NOT rejected) AS valid,
           count(*) FILTER (NOT rejected AND quantity IS NULL) AS null_quantity_valid,
           count(*) FILTER (rejected) / count(*) AS reject_rate
    FROM checked GROUP BY ALL"""


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-rule failure counts and the reject rate for each load."""
    return rejects.aggregate_quality_metrics(
        validate_all_loads(spark, data_dir).tagged(), INGEST_DATE
    )


MISSING_IDS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}, {_DIMENSION_IDS_CTE},
    missing AS (
        SELECT dimension, missing_id, count(*) AS order_rows,
               min(ingest_date) AS first_load, max(ingest_date) AS last_load
        FROM (SELECT 'customer' AS dimension, customer_id AS missing_id, ingest_date
              FROM checked WHERE unknown_customer
              UNION ALL
              SELECT 'product', product_id, ingest_date FROM checked WHERE unknown_product)
        GROUP BY ALL)
    SELECT dimension, row_number() OVER (
               PARTITION BY dimension ORDER BY order_rows DESC, missing_id NULLS FIRST
           )::INT AS rank, missing_id, order_rows, first_load, last_load,
           EXISTS (SELECT 1 FROM newest n WHERE n.dimension = m.dimension
                   AND n.id IS NOT DISTINCT FROM missing_id) AS listed_now
    FROM missing m QUALIFY rank <= 100"""


def orphan_key_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 orphan foreign keys per dimension, ranked by rejected order count."""
    return _audit_dimensions(Extract(spark, data_dir), keys.missing_ids)


DUPLICATE_IDS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}, {_DIMENSION_IDS_CTE},
    used AS (
        SELECT 'customer' AS dimension, customers_date AS snapshot_date, customer_id AS id
        FROM dated UNION ALL SELECT 'product', products_date, product_id FROM dated),
    repeated AS (
        SELECT dimension, ingest_date AS snapshot_date, id, count(*) AS row_count,
               count(DISTINCT (name, detail, label, price)) AS versions
        FROM listed GROUP BY ALL HAVING row_count > 1)
    SELECT *, (SELECT count(*) FROM used u WHERE u.dimension = r.dimension
               AND u.snapshot_date = r.snapshot_date AND u.id IS NOT DISTINCT FROM r.id
           ) AS orders_affected
    FROM repeated r"""


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each snapshot, which cause join fan-out from Raw to Silver."""
    extract = Extract(spark, data_dir)
    source_dimensions = (
        Dimension.measure("customer", "customer_id", extract.table(CUSTOMERS.name)),
        Dimension.measure("product", "product_id", extract.table(PRODUCTS.name)),
    )
    return _audit_dimensions(extract, keys.repeated_ids, source_dimensions)


UNUSED_IDS_SQL = f"""
    WITH {_DIMENSION_IDS_CTE},
    unused AS (
        SELECT dimension, id FROM newest WHERE id IS NOT NULL
        EXCEPT SELECT 'customer', customer_id FROM raw_orders
        EXCEPT SELECT 'product', product_id FROM raw_orders)
    SELECT dimension, id, min(ingest_date) AS first_listed, count(DISTINCT ingest_date) AS snapshots
    FROM unused JOIN listed USING (dimension, id) GROUP BY ALL"""


def unreferenced_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products in the latest snapshots that no order references."""
    return _audit_dimensions(Extract(spark, data_dir), keys.unused_ids)


DUPLICATE_ORDERS_SQL = """
    WITH versioned AS (
        SELECT order_id, ingest_date, (customer_id, product_id, quantity, order_date) AS version
        FROM raw_orders WHERE order_id IS NOT NULL),
    conflicts AS (
        SELECT order_id FROM versioned
        GROUP BY order_id, ingest_date HAVING count(DISTINCT version) > 1)
    SELECT order_id, count(*) AS row_count, count(DISTINCT ingest_date) AS loads,
           count(DISTINCT version) AS versions,
           min(ingest_date) AS first_load, max(ingest_date) AS last_load,
           CASE WHEN order_id IN (SELECT order_id FROM conflicts) THEN 'conflict'
                WHEN versions > 1 THEN 'changed' WHEN loads > 1 THEN 'resent' ELSE 'copy'
           END AS kind
    FROM versioned GROUP BY order_id HAVING row_count > 1"""


def repeated_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs and classify each as `copy`, `resent`, `changed` or `conflict`."""
    return keys.find_duplicate_orders(Extract(spark, data_dir).table(ORDERS.name))


_NUMBER_PROFILE_SQL = "min({0})::DOUBLE, max({0})::DOUBLE, NULL::BIGINT, NULL::BIGINT"
_TEXT_PROFILE_SQL = """NULL::DOUBLE, NULL::DOUBLE, max(length({0})),
    count(*) FILTER ({0} = '' OR {0} LIKE ' %' OR {0} LIKE '% ')"""

COLUMN_PROFILE_SQL = """
    SELECT * FROM ({}) profile(table_name, ingest_date, column_name, row_count, null_count,
                               distinct_count, min_value, max_value, max_length, untidy_count)
""".format(
    " UNION ALL ".join(
        f"""SELECT '{table.name}', ingest_date, '{name}', count(*), count(*) - count({name}),
                   count(DISTINCT {name}), {stats_template.format(name)}
            FROM {table.name} GROUP BY ingest_date"""
        for table in RAW_TABLES
        for name in table.columns
        for stats_template in [
            (
                _TEXT_PROFILE_SQL
                if table.schema[name].dataType.typeName() == "string"
                else _NUMBER_PROFILE_SQL
            )
        ]
    )
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Raw column by date: nulls, cardinality, range, and empty or untrimmed text."""
    extract = Extract(spark, data_dir)
    table_names = [table.name for table in RAW_TABLES]
    return union_with_label(
        "table_name",
        {name: profiles.profile_columns(extract.table(name)) for name in table_names},
    )


LATENESS_SQL = f"""
    WITH loads AS (
        SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date)::DATE AS previous
        FROM raw_orders GROUP BY ingest_date),
    lagged AS (
        SELECT *, {sql.parse_strict_date("order_date")} AS placed, (ingest_date::DATE - placed)::INT AS days
        FROM raw_orders JOIN loads USING (ingest_date))
    SELECT ingest_date, count(*) AS order_rows, count(*) - count(placed) AS bad_dates,
           count(*) FILTER (days < 0) AS future_rows,
           count(*) FILTER (placed <= previous) AS late_rows,
           quantile_disc(days, 0.5) FILTER (days >= 0) AS median_lag,
           max(days) FILTER (days >= 0) AS max_lag
    FROM lagged GROUP BY ALL"""


def late_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and counts of late-arriving orders and invalid dates per load."""
    extract = Extract(spark, data_dir)
    return profiles.profile_late_orders(
        extract.table(ORDERS.name), extract.dates(ORDERS)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs present in at least 1% of orders, with approximate counts."""
    orders = Extract(spark, data_dir).table(ORDERS.name)
    return profiles.find_hot_keys(orders, ["customer_id", "product_id"])


RESOLVED_REJECTS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    waits AS (
        SELECT ingest_date, order_id,
               (SELECT min(v.ingest_date) FROM checked v WHERE NOT v.rejected
                AND v.order_id = r.order_id AND v.ingest_date > r.ingest_date
               )::DATE - ingest_date::DATE AS days
        FROM checked r WHERE rejected)
    SELECT ingest_date, count(*) AS rejected, count(days) AS resolved,
           count(*) - count(order_id) AS without_id, count(order_id) - count(days) AS still_open,
           sum(days)::DOUBLE / count(days) AS avg_wait_days
    FROM waits GROUP BY ALL"""


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's rejects later resent as valid orders, with the mean time to resolution."""
    return rejects.summarize_reject_resolution(validate_all_loads(spark, data_dir))


QUARANTINED_VALUE_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    valued AS (
        SELECT ingest_date, reasons, CASE WHEN quantity > 0 THEN quantity::HUGEINT * (
                   SELECT round(min(price) * 100)::HUGEINT FROM raw_products p
                   WHERE p.ingest_date = products_date
                   AND p.product_id IS NOT DISTINCT FROM r.product_id) END AS cents
        FROM checked r WHERE rejected)
    SELECT ingest_date, reasons AS rejection_reasons, count(*) AS order_rows,
           count(cents) AS priced_rows, {sql.REVENUE} AS held_value
    FROM valued GROUP BY ALL"""


def quarantined_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of quarantined orders per load and combination of rejection reasons."""
    validation = validate_all_loads(spark, data_dir, "price")
    return rejects.compute_rejected_revenue(
        validation.rejected(), validation.dimensions["product"], validation.hot_keys
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic random sample of 20 rejects per load and combination of reasons."""
    return rejects.sample_rejected_orders(
        validate_all_loads(spark, data_dir).rejected()
    )
