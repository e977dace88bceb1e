"""Streaming deduplication of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tierlake.schemas import ORDERS
from tierlake.sources.lake import DataLake
from tierlake.streaming.job import BatchLog, StreamingJob


class DistinctOrdersStream(StreamingJob):
    """Appends the first occurrence of each order and drops duplicates, however late they arrive.

    `dropDuplicates` would shuffle every duplicate of an order to one task, whereas an aggregation
    combines them before the shuffle. It tracks the first and latest batch containing each order,
    and the order is new only when the two match. State never expires, so it is stored in RocksDB.
    """

    name = "distinct_orders"
    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(self, lake: DataLake, orders: DataFrame):
        super().__init__(lake, orders)
        self._output = BatchLog(lake, f"{self.folder}/orders", ORDERS.schema)

    def rows(self) -> DataFrame:
        # In a stream this is the micro-batch timestamp, which the checkpoint restores on restart.
        timestamped_df = self.orders.withColumn("seen", current_timestamp())
        return timestamped_df.groupBy(*ORDERS.columns).agg(
            (F.min("seen") == F.max("seen")).alias("new")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._output.write(batch_df.filter("new"), batch_id)

    def result(self) -> DataFrame:
        return self._output.read()
