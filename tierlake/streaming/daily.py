"""Streaming order counts in daily windows by order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType

from tierlake.functions.dates import days_between, strict_date
from tierlake.functions.money import total
from tierlake.operators.quality import BAD_QUANTITY
from tierlake.operators.versions import deduplicate_by_precedence
from tierlake.schemas import INGEST_DATE, ORDERS, build_schema
from tierlake.sources.lake import DataLake
from tierlake.sources.versioned import VersionedTable
from tierlake.streaming.job import BatchLog, StreamingJob

MAX_LAG_DAYS = 180

_DAILY_METRICS_SCHEMA = build_schema(
    order_rows=LongType(),
    items=LongType(),
    bad_quantity=LongType(),
    last_load=StringType(),
)


class DailyOrdersStream(StreamingJob):
    """Maintains daily order totals, updating them as late orders arrive.

    A row is accepted if its order date is 0 to `max_lag_days` days before its ingest date. Other
    rows go to a side output. Windows never close, which costs one state row per day: a watermark
    would silently drop accepted rows from an old load that arrives late.
    """

    name = "daily_orders"
    output_mode = "update"
    # Each task shuffles one row per day, so the state needs few partitions at any volume.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(
        self, lake: DataLake, orders: DataFrame, max_lag_days: int = MAX_LAG_DAYS
    ):
        super().__init__(lake, orders)
        self._max_lag_days = max_lag_days
        daily_schema = build_schema(
            *build_schema(order_day=DateType()), *_DAILY_METRICS_SCHEMA
        )
        self._days = VersionedTable(lake.spark, f"{self.folder}/days", daily_schema)
        rejected_schema = build_schema(*ORDERS.folder_schema, reason=StringType())
        self._set_aside = BatchLog(lake, f"{self.folder}/set_aside", rejected_schema)

    def _judged(self) -> DataFrame:
        lag_days = days_between(col("order_day"), col(INGEST_DATE))
        rejection_reason = (
            when(lag_days.isNull(), "undated")
            .when(lag_days < 0, "future")
            .when(lag_days > self._max_lag_days, "too_late")
        )
        parsed_df = self.orders.withColumn("order_day", strict_date(col("order_date")))
        return parsed_df.withColumn("reason", rejection_reason)

    def rows(self) -> DataFrame:
        accepted_df = self._judged().filter(isnull("reason"))
        quantity = col("quantity")
        return accepted_df.groupBy("order_day").agg(
            count("*").alias("order_rows"),
            total(when(quantity > 0, quantity)).alias("items"),
            count_if(BAD_QUANTITY.fails()).alias("bad_quantity"),
            F.max(col(INGEST_DATE).cast("date")).cast("string").alias("last_load"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Upsert by day. Row counts only increase, so the record with the higher count is newer.
        combined_df = self._days.read().unionByName(batch_df)
        self._days.write(
            deduplicate_by_precedence(
                combined_df, ["order_day"], _DAILY_METRICS_SCHEMA.fieldNames()
            )
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        rejected_df = self._judged().filter(isnotnull("reason"))
        return {
            **super().writers(),
            "set_aside": rejected_df.writeStream.foreachBatch(self._set_aside.write),
        }

    def result(self) -> DataFrame:
        return self._days.read()

    def set_aside(self) -> DataFrame:
        """Return the rows excluded from the daily totals, each with its `reason`."""
        return self._set_aside.read()
