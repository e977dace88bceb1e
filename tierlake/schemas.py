"""Data lake table definitions. Each one drives the table's reader, writer and catalog entry."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INGEST_DATE = "ingest_date"
REJECTION_REASONS = "rejection_reasons"

# Optional sales column, never persisted: the number of identical sales that a row represents.
WEIGHT = "weight"


@dataclass(frozen=True)
class Table:
    """A date-partitioned table, stored as one `folder_key=DATE` directory per date under `path`.

    `schema` covers the columns in the data files. The date is stored only in the partition path.
    """

    name: str
    path: str
    format: str
    schema: StructType
    folder_key: str = INGEST_DATE

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def folder_schema(self) -> StructType:
        """The file schema plus the partition column, typed as string to prevent type inference."""
        return StructType(
            [*self.schema.fields, StructField(self.folder_key, StringType())]
        )


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


CUSTOMERS = Table(
    name="raw_customers",
    path="raw/customers",
    format="csv",
    schema=build_schema(
        customer_id=LongType(), name=StringType(), city=StringType(), state=StringType()
    ),
)

PRODUCTS = Table(
    name="raw_products",
    path="raw/products",
    format="csv",
    schema=build_schema(
        product_id=LongType(),
        name=StringType(),
        category=StringType(),
        price=DoubleType(),
    ),
)

ORDERS = Table(
    name="raw_orders",
    path="raw/orders",
    format="csv",
    schema=build_schema(
        order_id=LongType(),
        customer_id=LongType(),
        product_id=LongType(),
        quantity=LongType(),
        order_date=StringType(),
    ),
)

QUARANTINED_ORDERS = Table(
    name="quarantine_orders",
    path="quarantine/rejected_orders",
    format="json",
    schema=build_schema(*ORDERS.schema, rejection_reasons=ArrayType(StringType())),
    folder_key="data",
)

SILVER_SALES = Table(
    name="silver_sales",
    path="processed/sales_fact",
    format="parquet",
    schema=build_schema(
        *ORDERS.schema,
        name_customer=StringType(),
        city=StringType(),
        state=StringType(),
        name_product=StringType(),
        category=StringType(),
        price=DoubleType(),
        line_total=DoubleType(),
    ),
)

GOLD_SALES = Table(
    name="gold_sales",
    path="gold/sales_by_state_category",
    format="parquet",
    schema=build_schema(
        state_code=StringType(),
        category=StringType(),
        revenue=DoubleType(),
        order_count=LongType(),
        items_sold=LongType(),
        avg_ticket=DoubleType(),
    ),
)

RAW_TABLES = (CUSTOMERS, PRODUCTS, ORDERS)
LAKE_TABLES = (*RAW_TABLES, QUARANTINED_ORDERS, SILVER_SALES, GOLD_SALES)

# Track the source file of each Raw record, so that a single file can be redelivered.
RECEIPT_TABLES = {
    table: replace(
        table,
        name=f"{table.name}_receipts",
        path=table.path.replace("raw/", "receipts/"),
        format="parquet",
        schema=build_schema(*table.schema, file_path=StringType()),
    )
    for table in RAW_TABLES
}
