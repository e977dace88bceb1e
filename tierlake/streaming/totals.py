"""Running totals, stored in a table that each micro-batch updates incrementally.

Micro-batches reuse the batch operators, whose joins are size-checked and salted; a join inside a
streaming aggregation would be neither. The table version is the ID of the last batch applied.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, isnotnull, lit, struct
from pyspark.sql.types import LongType, StringType, StructType

from tierlake.audits.rejects import count_by_rejection_reasons
from tierlake.operators.dimensions import Dimension
from tierlake.operators.joins import NO_HOT_KEYS, lookup_join, measure_bytes
from tierlake.operators.measures import (
    GOLD_KEYS,
    TOTALS_SCHEMA,
    gold_totals,
    measure_columns,
)
from tierlake.operators.quality import Validation
from tierlake.operators.versions import ORDER_PRECEDENCE, deduplicate_by_precedence
from tierlake.schemas import INGEST_DATE, ORDERS, build_schema
from tierlake.session import checkpoint
from tierlake.sources.keyed import KeyedTable
from tierlake.sources.lake import DataLake
from tierlake.sources.versioned import VersionedTable
from tierlake.streaming.job import StreamingJob

_VERSION_COLUMNS = (INGEST_DATE, *ORDER_PRECEDENCE)


class TotalsStream(StreamingJob):
    """Sums the `amounts` columns of each batch's `changes` into running totals grouped by `keys`."""

    keys: StructType
    amounts: StructType

    def __init__(
        self, lake: DataLake, orders: DataFrame, dimensions: Sequence[Dimension] = ()
    ):
        super().__init__(lake, orders)
        self.dimensions = dimensions
        schema = build_schema(*self.keys, *self.amounts)
        self.totals = VersionedTable(lake.spark, f"{self.folder}/totals", schema)

    @abstractmethod
    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the deltas to add to the totals. Negative values are retractions."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.totals.version:
            return
        amount_columns = self.amounts.fieldNames()
        totals_df = (
            self.changes(batch_df, batch_id)
            .unionByName(self.totals.read())
            .groupBy(*self.keys.fieldNames())
            .agg(*(F.sum(name).alias(name) for name in amount_columns))
        )
        has_nonzero_amount = exists(array(*amount_columns), lambda amount: amount != 0)
        self.totals.write(totals_df.filter(has_nonzero_amount), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class QualityStream(TotalsStream):
    """Counts valid and rejected orders by ingest date and combination of rejection reasons."""

    name = "quality"
    keys = build_schema(ingest_date=StringType(), rejection_reasons=StringType())
    amounts = build_schema(order_rows=LongType())

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return count_by_rejection_reasons(
            Validation(batch_df, self.dimensions).tagged()
        )


class GoldStream(TotalsStream):
    """Incrementally maintains the Gold measures by state and category."""

    name = "gold"
    keys = build_schema(state_code=StringType(), category=StringType())
    amounts = TOTALS_SCHEMA

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return gold_totals(Validation(batch_df, self.dimensions).weighted_sales())

    def result(self) -> DataFrame:
        return self.totals.read().select(*GOLD_KEYS, *measure_columns())


def _get_latest_order_versions(orders: DataFrame) -> DataFrame:
    return deduplicate_by_precedence(orders, ["order_id"], _VERSION_COLUMNS)


class CurrentOrdersStream(TotalsStream):
    """Maintains totals per product, retracting an order's previous version when it is resent.

    A keyed table holds the current version of each order. Each batch reads only the ID ranges it
    references and upserts only new or changed orders. These are persisted first, along with the
    previous product and quantity, so a retried batch applies the same corrections.
    """

    name = "current_orders"
    keys = build_schema(product_id=LongType())
    amounts = build_schema(order_count=LongType(), items_sold=LongType())

    def __init__(self, lake: DataLake, orders: DataFrame):
        super().__init__(lake, orders)
        spark = lake.spark
        order_schema = ORDERS.folder_schema
        correction_schema = build_schema(
            *order_schema, old_product_id=LongType(), old_quantity=LongType()
        )
        self._corrections = VersionedTable(
            spark, f"{self.folder}/corrections", correction_schema
        )
        self._current = KeyedTable(
            spark,
            f"{self.folder}/current",
            order_schema,
            "order_id",
            _get_latest_order_versions,
        )

    def _newer_versions(self, batch_df: DataFrame) -> DataFrame:
        version = struct(*_VERSION_COLUMNS)
        old_version = col("old")
        incoming_df = checkpoint(
            _get_latest_order_versions(batch_df.filter(isnotnull("order_id")))
        )
        ids_df = incoming_df.select("order_id")
        candidates_df = self._current.entries_near(ids_df)
        existing_df = (
            lookup_join(
                candidates_df,
                ids_df,
                ["order_id"],
                "left_semi",
                measure_bytes(ids_df),
                NO_HOT_KEYS,
            )
            .groupBy("order_id")
            .agg(F.max(version).alias("old"))
        )
        upserts_df = incoming_df.join(existing_df, "order_id", "left").filter(
            old_version.isNull() | (version > old_version)
        )
        old_values = {
            "old_product_id": old_version["product_id"],
            "old_quantity": old_version["quantity"],
        }
        return upserts_df.withColumns(old_values)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id > self._corrections.version:
            self._corrections.write(self._newer_versions(batch_df), batch_id)
        corrections_df = self._corrections.read()
        self._current.add(corrections_df, batch_id)

        def compute_deltas(
            product_column: str, quantity_column: str, sign: int
        ) -> DataFrame:
            return corrections_df.filter(col(quantity_column) > 0).select(
                col(product_column).alias("product_id"),
                lit(sign).alias("order_count"),
                (col(quantity_column) * sign).alias("items_sold"),
            )

        additions_df = compute_deltas("product_id", "quantity", 1)
        return additions_df.unionByName(
            compute_deltas("old_product_id", "old_quantity", -1)
        )
