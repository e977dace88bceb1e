"""Business reports over the sales from all loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.analytics import breakdowns, estimates, products, trends
from tierlake.operators.loads import list_ingest_dates
from tierlake.operators.measures import gold_measures, gold_sort_order
from tierlake.operators.quality import Validation
from tierlake.plans.gold import (
    BUYER_SKETCHES,
    merge_cumulative_gold,
    write_buyer_sketches,
    write_monthly_gold,
)
from tierlake.queries import shared_sql as sql
from tierlake.queries.inputs import (
    GOLD_ATTRIBUTES,
    validate_all_loads,
    read_all_sales,
    create_scratch_lake,
)
from tierlake.schemas import ORDERS
from tierlake.sources.extract import Extract
from tierlake.sources.raw import get_point_in_time_dimensions, get_latest_dimensions

OVERALL_GOLD_SQL = f"""
    WITH {sql.ALL_LOADS_CTES} SELECT state_code, category, {sql.MEASURES} FROM gold_sales GROUP BY ALL"""


def sales_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, items and average ticket of valid orders by state and category."""
    return gold_measures(read_all_sales(spark, data_dir)).orderBy(*gold_sort_order())


CUMULATIVE_GOLD_SQL = f"""
    WITH {sql.build_layer_ctes(sql.ORDERS_AFTER_REDELIVERY)}
    SELECT state_code, category, {sql.MEASURES} FROM gold_sales GROUP BY ALL"""


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative Gold table from all loads, then merge the redelivered loads into it."""
    extract = Extract(spark, data_dir)
    lake = create_scratch_lake(spark)

    def merge_orders(orders: DataFrame) -> DataFrame:
        ingest_dates = list_ingest_dates(orders)
        dimensions = get_point_in_time_dimensions(
            extract, ingest_dates, GOLD_ATTRIBUTES
        )
        return merge_cumulative_gold(
            lake, Validation(orders, dimensions).weighted_sales(), ingest_dates
        )

    merge_orders(extract.table(ORDERS.name))
    return merge_orders(extract.table("redelivered_orders"))


RESTATED_REVENUE_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    repriced AS (
        SELECT *, (SELECT min(price) FROM raw_products p
                   WHERE p.ingest_date = (SELECT max(ingest_date) FROM raw_products)
                   AND p.product_id IS NOT DISTINCT FROM s.product_id) AS newest_price
        FROM sales s),
    restated AS (
        SELECT *, quantity::HUGEINT * round(coalesce(newest_price, price) * 100)::HUGEINT AS anew
        FROM repriced)
    SELECT ingest_date, category, {sql.REVENUE} AS booked_revenue,
           {sql.cents_to_amount("coalesce(sum(anew), 0)")} AS restated_revenue,
           {sql.cents_to_amount(f"coalesce(sum(anew), 0) - {sql.CENTS}")} AS difference,
           count(newest_price) FILTER (newest_price IS DISTINCT FROM price) AS repriced_rows
    FROM restated GROUP BY ALL"""


def price_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's booked revenue with its revenue restated at the latest prices."""
    validation = validate_all_loads(spark, data_dir, "category", "price")
    return breakdowns.restate_revenue(
        validation.weighted_sales(), validation.dimensions["product"]
    )


ROLLUP_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT CASE WHEN grouping(state_code) = 0 AND grouping(category) = 0 THEN 'state_category'
                WHEN grouping(state_code) = 0 THEN 'state'
                WHEN grouping(category) = 0 THEN 'category' ELSE 'total' END AS level,
           state_code, category, {sql.MEASURES}, count(DISTINCT customer_id) AS buyers
    FROM gold_sales GROUP BY CUBE (state_code, category) HAVING count(*) > 0"""


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Gold measures and distinct buyers over a cube of state and category."""
    return breakdowns.rollup_sales(read_all_sales(spark, data_dir))


DEDUPLICATED_GOLD_SQL = f"""
    WITH {sql.build_layer_ctes(sql.CURRENT_ORDERS, newest_snapshots=True)},
    once AS (
        SELECT * FROM sales
        QUALIFY row_number() OVER (
            PARTITION BY order_id
            ORDER BY state DESC NULLS LAST, price DESC NULLS LAST, category DESC NULLS LAST) = 1)
    SELECT state AS state_code, category, {sql.MEASURES}
    FROM once WHERE state IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""


def gold_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated orders, validated and priced against the latest snapshots."""
    extract = Extract(spark, data_dir)
    dimensions = get_latest_dimensions(extract, GOLD_ATTRIBUTES)
    return breakdowns.aggregate_deduplicated(extract.table(ORDERS.name), *dimensions)


CLEAN_LABEL_GOLD_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT coalesce(nullif(upper(trim(state, ' ')), ''), 'UNKNOWN') AS state_code,
           coalesce(nullif(upper(trim(category, ' ')), ''), 'UNKNOWN') AS category, {sql.MEASURES}
    FROM sales GROUP BY 1, 2"""


def gold_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sales after trimming and uppercasing the state and category labels."""
    return breakdowns.aggregate_with_clean_labels(read_all_sales(spark, data_dir))


CHANGE_BETWEEN_LOADS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    loads AS (
        SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date
        FROM raw_orders GROUP BY ingest_date),
    compared AS (
        SELECT l.ingest_date, state_code, category, previous_date,
               coalesce(sum(cents) FILTER (g.ingest_date = l.ingest_date), 0) AS later,
               coalesce(sum(cents) FILTER (g.ingest_date = previous_date), 0) AS earlier
        FROM loads l JOIN gold_sales g ON g.ingest_date BETWEEN previous_date AND l.ingest_date
        GROUP BY ALL)
    SELECT * EXCLUDE (later, earlier), {sql.cents_to_amount("later")} AS revenue,
           {sql.cents_to_amount("earlier")} AS previous_revenue, {sql.cents_to_amount("later - earlier")} AS change,
           (later - earlier)::DOUBLE / nullif(earlier, 0) AS change_ratio
    FROM compared"""


def gold_change_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue change between consecutive loads for each state and category."""
    ingest_dates = Extract(spark, data_dir).dates(ORDERS)
    return trends.compare_revenue_between_loads(
        read_all_sales(spark, data_dir), ingest_dates
    )


MONTHLY_GOLD_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT CASE WHEN {sql.parse_strict_date("order_date")} IS NULL THEN 'unknown' ELSE order_date[:7] END
               AS order_month, state_code, category, {sql.MEASURES}
    FROM gold_sales GROUP BY ALL"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold measures by order month, regardless of ingest date."""
    return write_monthly_gold(
        create_scratch_lake(spark), read_all_sales(spark, data_dir)
    )


ROLLING_REVENUE_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    daily AS (
        SELECT state_code, category, {sql.parse_strict_date("order_date")} AS order_day,
               {sql.CENTS} AS cents
        FROM gold_sales GROUP BY ALL)
    SELECT state_code, category, order_day, {sql.cents_to_amount("cents")} AS revenue,
           {sql.cents_to_amount("sum(cents) OVER (days RANGE INTERVAL 6 DAYS PRECEDING)")} AS revenue_7d,
           {sql.cents_to_amount("sum(cents) OVER days")} AS revenue_to_date
    FROM daily WHERE order_day IS NOT NULL
    WINDOW days AS (PARTITION BY state_code, category ORDER BY order_day)"""


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per state and category, with 7-day rolling and cumulative totals."""
    return trends.rolling_revenue(read_all_sales(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
    WITH {sql.ALL_LOADS_CTES}
    SELECT state_code, category,
           row_number() OVER (peers ORDER BY {sql.CENTS} DESC, product_id)::INT AS rank,
           product_id, {sql.REVENUE} AS revenue, coalesce(sum(quantity), 0)::BIGINT AS items_sold,
           {sql.CENTS}::DOUBLE / nullif(sum({sql.CENTS}) OVER peers, 0) AS revenue_share
    FROM gold_sales WHERE product_id IS NOT NULL GROUP BY state_code, category, product_id
    WINDOW peers AS (PARTITION BY state_code, category) QUALIFY rank <= 5"""


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each state and category."""
    return products.top_products(read_all_sales(spark, data_dir))


CUSTOMER_VALUE_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    favourites AS (
        SELECT customer_id, category AS top_category FROM sales WHERE category IS NOT NULL
        GROUP BY customer_id, category
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY {sql.CENTS} DESC, category) = 1)
    SELECT customer_id, {sql.MEASURES}, min({sql.parse_strict_date("order_date")}) AS first_order,
           max({sql.parse_strict_date("order_date")}) AS last_order, top_category
    FROM sales LEFT JOIN favourites USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY ALL"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sales measures, first and last order dates, and top category."""
    return breakdowns.aggregate_by_customer(read_all_sales(spark, data_dir))


REVENUE_CLASSES_SQL = f"""
    WITH {sql.ALL_LOADS_CTES},
    ranked AS (
        SELECT product_id, sum(cents) AS earned, row_number() OVER best AS rank,
               sum(sum(cents)) OVER best AS running, sum(sum(cents)) OVER () AS overall
        FROM sales WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(cents) > 0
        WINDOW best AS (ORDER BY sum(cents) DESC, product_id))
    SELECT product_id, {sql.cents_to_amount("earned")} AS revenue, rank,
           running::DOUBLE / overall AS cumulative_share,
           CASE WHEN (running - earned) * 100 < overall * 80 THEN 'A'
                WHEN (running - earned) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS revenue_class
    FROM ranked"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis: rank products by revenue and classify them by cumulative share."""
    return products.classify_products_abc(read_all_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per load and group, then merge them to estimate distinct buyers."""
    lake = create_scratch_lake(spark)
    write_buyer_sketches(
        lake, read_all_sales(spark, data_dir), Extract(spark, data_dir).dates(ORDERS)
    )
    return estimates.estimate_distinct_buyers(lake.read(BUYER_SKETCHES))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of line totals per state and category."""
    return estimates.estimate_line_total_quantiles(
        validate_all_loads(spark, data_dir, *GOLD_ATTRIBUTES).sales()
    )
