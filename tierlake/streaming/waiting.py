"""Buffer orders until their late-arriving customer record is available."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import LongType, StringType

from tierlake.functions.dates import days_between
from tierlake.operators.joins import lookup_join
from tierlake.operators.quality import UNKNOWN_CUSTOMER
from tierlake.operators.stacking import union_with_label
from tierlake.schemas import (
    INGEST_DATE,
    ORDERS,
    QUARANTINED_ORDERS,
    REJECTION_REASONS,
    Table,
    build_schema,
)
from tierlake.session import cached, no_rows
from tierlake.sources.keyed import KeyedTable
from tierlake.sources.lake import DataLake
from tierlake.streaming.job import BatchLog, StreamingJob, append_idempotently

MAX_WAIT_DAYS = 60

_ORDER_COLUMNS = ORDERS.folder_schema.fieldNames()
_OUTCOME_SCHEMA = build_schema(
    *ORDERS.folder_schema, released_on=StringType(), status=StringType()
)

# Estimated in-memory size of a customer ID and a date.
_BYTES_PER_LISTING = 48


def _get_first_listing_dates(listings_df: DataFrame) -> DataFrame:
    return listings_df.groupBy("customer_id").agg(F.min("listed_on").alias("listed_on"))


class LateArrivingCustomerStream(StreamingJob):
    """Emits orders once their customer record arrives and quarantines those that time out.

    Each order is `ready` immediately, `released` later, `expired`, or still `waiting`. Files must
    land in date order, but one feed may be read far ahead of the other, so the watermark for
    expiring orders is the latest date in the customer feed. Once `catch_up` has drained both feeds,
    no older customer record can arrive and the watermark advances to the latest date in either.

    A stream-stream join would keep every order in state, with all of a high-volume customer's
    orders in one task. This job carries only the waiting orders between steps, plus one row per
    customer. Batch n is step 2n, and the catch-up after it is step 2n + 1.
    """

    name = "await_customer"

    def __init__(
        self,
        lake: DataLake,
        orders: DataFrame,
        customers: DataFrame,
        max_wait_days: int = MAX_WAIT_DAYS,
    ):
        super().__init__(lake, orders)
        self._customers = customers
        self._patience_days = max_wait_days
        listing_schema = build_schema(customer_id=LongType(), listed_on=StringType())
        self._known = KeyedTable(
            lake.spark,
            f"{self.folder}/customers",
            listing_schema,
            "customer_id",
            _get_first_listing_dates,
        )
        self._outcomes = BatchLog(
            lake, f"{self.folder}/outcomes", _OUTCOME_SCHEMA, folders=["status"]
        )

    def rows(self) -> DataFrame:
        listings_df = self._customers.select("customer_id", INGEST_DATE)
        return union_with_label(
            "feed", {"orders": self.orders, "customers": listings_df}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_max_dates = dict(
                batch_df.groupBy("feed").agg(F.max(INGEST_DATE)).collect()
            )
            if "customers" in batch_max_dates:
                self._add_new_customers(batch_df, batch_id)
            watermarks = self._progress(batch_id - 1)
            watermarks |= {
                feed: max(date, watermarks.get(feed, date))
                for feed, date in batch_max_dates.items()
            }
            self.lake.files.write(
                self._progress_file(batch_id), json.dumps(watermarks).encode()
            )
            incoming_df = batch_df.filter(col("feed") == "orders")
            self._step(2 * batch_id, incoming_df, watermarks.get("customers"))

    def catch_up(self) -> None:
        super().catch_up()
        batch_id = self._outcomes.latest() // 2
        if watermarks := self._progress(batch_id):
            empty_df = no_rows(self.lake.spark, ORDERS.folder_schema)
            self._step(2 * batch_id + 1, empty_df, max(watermarks.values()))

    def _progress_file(self, batch_id: int) -> str:
        return f"{self.folder}/progress/{batch_id}"

    def _progress(self, batch_id: int) -> dict[str, str]:
        """Return the latest ingest date of each feed, up to and including `batch_id`."""
        return (
            json.loads(self.lake.files.read(self._progress_file(batch_id)))
            if batch_id >= 0
            else {}
        )

    def _add_new_customers(self, batch_df: DataFrame, batch_id: int) -> None:
        listings_df = batch_df.filter(
            (col("feed") == "customers") & isnotnull("customer_id")
        )
        first_seen_df = _get_first_listing_dates(
            listings_df.withColumnRenamed(INGEST_DATE, "listed_on")
        )
        self._known.add(
            first_seen_df.join(self._known.entries(), "customer_id", "left_anti"),
            batch_id,
        )

    def _step(self, step: int, incoming_df: DataFrame, watermark: str | None) -> None:
        """Assign a status to incoming and waiting orders, unless the step is already committed."""
        last_step = self._outcomes.latest()
        if last_step >= 0:
            self._quarantine_expired(last_step)
        if last_step < step:
            waiting_df = self._with_status(last_step, "waiting").select(_ORDER_COLUMNS)
            pending_df = incoming_df.select(_ORDER_COLUMNS).union(waiting_df)
            self._outcomes.write(self._decided(pending_df, lit(watermark)), step)
            self._quarantine_expired(step)

    def _quarantine_expired(self, step: int) -> None:
        def build_outputs() -> dict[Table, DataFrame]:
            expired_df = self._with_status(step, "expired")
            return {
                QUARANTINED_ORDERS: expired_df.withColumn(
                    REJECTION_REASONS, lit([UNKNOWN_CUSTOMER.label])
                )
            }

        append_idempotently(self.lake, f"{self.folder}/appends/{step}", build_outputs)

    def _decided(self, orders: DataFrame, watermark: Column) -> DataFrame:
        customers_df = self._known.entries()
        estimated_bytes = self._known.stored_rows * _BYTES_PER_LISTING
        wait_days = days_between(col(INGEST_DATE), col("listed_on"))
        status = (
            when(isnull("customer_id") | (wait_days <= 0), "ready")
            .when(wait_days <= self._patience_days, "released")
            .when(
                days_between(col(INGEST_DATE), watermark) > self._patience_days,
                "expired",
            )
            .otherwise("waiting")
        )
        return (
            lookup_join(orders, customers_df, ["customer_id"], "left", estimated_bytes)
            .withColumn("status", status)
            .withColumn(
                "released_on", when(col("status") == "released", col("listed_on"))
            )
        )

    def _with_status(self, step: int | None, *statuses: str) -> DataFrame:
        return self._outcomes.read(step).filter(col("status").isin(*statuses))

    def admitted(self) -> DataFrame:
        """Return the orders emitted so far, either immediately or after waiting."""
        return self._with_status(None, "ready", "released").select(_ORDER_COLUMNS)

    def result(self) -> DataFrame:
        """Return every order that had to wait for its customer, with its current status."""
        waiting_df = self._with_status(self._outcomes.latest(), "waiting")
        return self._with_status(None, "released", "expired").unionByName(waiting_df)
