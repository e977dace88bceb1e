"""Synthetic shop dataset, small enough to verify by hand: fourteen orders, one per edge case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df
from tierlake.operators.dimensions import Dimension
from tierlake.operators.quality import Validation
from tierlake.plans.ingest import ingest
from tierlake.schemas import CUSTOMERS, ORDERS, PRODUCTS, Table
from tierlake.sources.lake import DataLake

DAY_1, DAY_2, DAY_3 = DAYS = ["2026-08-01", "2026-08-02", "2026-08-03"]

CUSTOMER_ROWS = [
    (1, "Ana", "Recife", "PE"),
    (2, "João", "São Paulo", "SP"),
    (3, 'Lia, "Jr"', "Natal", None),
]

PRODUCT_ROWS = [
    (10, "Lamp", "Home", 10.0),
    (11, "Pen", "Office", 0.05),
    (12, "Mug", "Kitchen", None),
]

VALID_ORDERS = [
    (1, 1, 10, 2, DAY_1),
    (1, 1, 10, 2, DAY_1),
    (8, 1, 10, None, DAY_1),
    (9, 3, 10, 1, DAY_1),
    (10, 2, 11, 2, DAY_1),
    (11, 2, 11, 3, DAY_1),
    (12, 2, 12, 4, DAY_1),
    (None, 2, 10, 1, DAY_1),
]

QUANTITY = "quantidade <= 0"
CUSTOMER = "cliente_id inexistente"
PRODUCT = "produto_id inexistente"

REJECTED_ORDERS = {
    (2, 1, 10, 0, DAY_1): (QUANTITY,),
    (3, 1, 10, -1, DAY_1): (QUANTITY,),
    (4, 99, 10, 1, DAY_1): (CUSTOMER,),
    (5, 1, 99, 1, DAY_1): (PRODUCT,),
    (6, 99, 99, -3, DAY_1): (QUANTITY, CUSTOMER, PRODUCT),
    (7, None, 10, 1, DAY_1): (CUSTOMER,),
}

ORDER_ROWS = [*VALID_ORDERS, *REJECTED_ORDERS]

GOLD_ROWS = [
    ("PE", "Home", 40.0, 3, 4, 13.33),
    ("SP", "Home", 10.0, 0, 1, None),
    ("SP", "Office", 0.25, 2, 5, 0.12),
    ("SP", "Kitchen", 0.0, 1, 4, 0.0),
]


def with_ingest_dates(rows: list[tuple], *dates: str) -> list[tuple]:
    return [(*row, date) for date in dates for row in rows]


def make_raw_tables(spark: SparkSession, *ingest_dates: str) -> dict[Table, DataFrame]:
    """Return the `DAY_1` dimension snapshots and a copy of all orders for each ingest date."""
    return {
        CUSTOMERS: make_df(spark, CUSTOMERS, with_ingest_dates(CUSTOMER_ROWS, DAY_1)),
        PRODUCTS: make_df(spark, PRODUCTS, with_ingest_dates(PRODUCT_ROWS, DAY_1)),
        ORDERS: make_df(spark, ORDERS, with_ingest_dates(ORDER_ROWS, *ingest_dates)),
    }


def seed_lake(lake: DataLake, *ingest_dates: str) -> None:
    ingest(lake, make_raw_tables(lake.spark, *ingest_dates))


def validation(
    spark: SparkSession, customers: list[tuple] = CUSTOMER_ROWS
) -> Validation:
    raw_tables = make_raw_tables(spark, DAY_1)
    customers_df = make_df(spark, CUSTOMERS, with_ingest_dates(customers, DAY_1))
    dimensions = [
        Dimension.measure("customer", "customer_id", customers_df),
        Dimension.measure("product", "product_id", raw_tables[PRODUCTS]),
    ]
    return Validation(raw_tables[ORDERS], dimensions)
