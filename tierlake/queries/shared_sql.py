"""Pieces of DuckDB SQL from which the statements beside the queries are put together."""

from __future__ import annotations


def cents_to_amount(cents: str) -> str:
    """Cents as the nearest double. Dividing would round twice once they pass 53 bits."""
    return f"(({cents}) || 'e-2')::DOUBLE"


ORDER_COLUMNS = "order_id, customer_id, product_id, quantity, order_date"

SILVER_COLUMNS = """
    order_id, customer_id, product_id, quantity, nullif(order_date, '') AS order_date,
    name_customer, city, state, name_product, category, price,
    quantity * price AS line_total, ingest_date"""

CENTS = "coalesce(sum(cents), 0)"

REVENUE = cents_to_amount(CENTS)

# Adding the quotient's parity to twice the remainder sends exact halves to the even side.
AVG_TICKET = cents_to_amount(f"""
    CASE WHEN count(order_id) > 0 THEN sign({CENTS}) * (
        abs({CENTS}) // count(order_id)
        + (2 * (abs({CENTS}) % count(order_id)) + abs({CENTS}) // count(order_id) % 2
           > count(order_id))::INT) END""")

MEASURES = f"""
    {REVENUE} AS revenue, count(order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS items_sold, {AVG_TICKET} AS avg_ticket"""

FAILURE_COUNTS = """
    count(*) FILTER (bad_quantity) AS bad_quantity,
    count(*) FILTER (unknown_customer) AS unknown_customer,
    count(*) FILTER (unknown_product) AS unknown_product"""

ORDERS_AFTER_REDELIVERY = """(
    SELECT * FROM raw_orders
    WHERE ingest_date NOT IN (SELECT ingest_date FROM redelivered_orders)
    UNION ALL SELECT * FROM redelivered_orders)"""

CURRENT_ORDERS = """(
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingest_date DESC, quantity DESC NULLS LAST, customer_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1)"""


def parse_strict_date(text: str) -> str:
    """The date if `text` is a real one written exactly yyyy-MM-dd, otherwise null."""
    return f"""(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      AND {text} >= '0001' THEN try_cast({text} AS DATE) END)"""


def build_layer_ctes(orders: str = "raw_orders", newest_snapshots: bool = False) -> str:
    """Common table expressions `checked`, `sales` and `gold_sales` over the given orders."""
    in_force = "true" if newest_snapshots else "d.ingest_date <= o.ingest_date"
    return f"""
    dated AS (
        SELECT o.*,
               (SELECT max(ingest_date) FROM (SELECT DISTINCT ingest_date FROM raw_customers) d
                WHERE {in_force}) AS customers_date,
               (SELECT max(ingest_date) FROM (SELECT DISTINCT ingest_date FROM raw_products) d
                WHERE {in_force}) AS products_date
        FROM {orders} o),
    flagged AS (
        SELECT o.*, coalesce(quantity <= 0, false) AS bad_quantity,
               NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.ingest_date = customers_date
                           AND c.customer_id IS NOT DISTINCT FROM o.customer_id
               ) AS unknown_customer,
               NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.ingest_date = products_date
                           AND p.product_id IS NOT DISTINCT FROM o.product_id) AS unknown_product
        FROM dated o),
    checked AS (
        SELECT *, bad_quantity OR unknown_customer OR unknown_product AS rejected,
               concat_ws('|', CASE WHEN bad_quantity THEN 'quantidade <= 0' END,
                         CASE WHEN unknown_customer THEN 'cliente_id inexistente' END,
                         CASE WHEN unknown_product THEN 'produto_id inexistente' END) AS reasons
        FROM flagged),
    sales AS (
        SELECT o.*, nullif(c.name, '') AS name_customer, nullif(c.city, '') AS city,
               nullif(c.state, '') AS state, nullif(p.name, '') AS name_product,
               nullif(p.category, '') AS category, p.price,
               quantity::HUGEINT * round(p.price * 100)::HUGEINT AS cents
        FROM dated o
        JOIN raw_customers c
          ON c.ingest_date = customers_date AND c.customer_id IS NOT DISTINCT FROM o.customer_id
        JOIN raw_products p
          ON p.ingest_date = products_date AND p.product_id IS NOT DISTINCT FROM o.product_id
        WHERE coalesce(quantity > 0, true)),
    gold_sales AS (
        SELECT *, state AS state_code FROM sales
        WHERE state IS NOT NULL AND category IS NOT NULL)"""


ALL_LOADS_CTES = build_layer_ctes()

LATEST_LOAD_CTES = build_layer_ctes(
    "(SELECT * FROM raw_orders WHERE ingest_date = (SELECT max(ingest_date) FROM raw_orders))",
    newest_snapshots=True,
)

# One row per load; to follow the expressions of `layers`.
LOAD_COUNTS_CTE = f"""
    load_counts AS (
        SELECT ingest_date, count(*) AS raw_rows, count(*) FILTER (rejected) AS quarantine_rows,
               (SELECT count(*) FROM sales s WHERE s.ingest_date = c.ingest_date) AS silver_rows,
               (SELECT {REVENUE} FROM sales s WHERE s.ingest_date = c.ingest_date) AS total_sales,
               (SELECT count(DISTINCT (state, category)) FROM gold_sales g
                WHERE g.ingest_date = c.ingest_date) AS gold_rows
        FROM checked c GROUP BY ingest_date)"""
