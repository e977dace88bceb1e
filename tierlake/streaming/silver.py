"""Streaming pipeline from Raw to Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierlake.operators.loads import (
    UNSORTED_WRITE_CONF,
    normalize_empty_strings,
    rebalance_for_write,
    rebalance_by_date,
    list_ingest_dates,
)
from tierlake.operators.quality import Validation
from tierlake.schemas import ORDERS, QUARANTINED_ORDERS, SILVER_SALES, Table
from tierlake.session import cached
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import RawSource, get_point_in_time_dimensions
from tierlake.streaming.job import StreamingJob, append_idempotently


class SilverStream(StreamingJob):
    """Appends valid orders to Silver and rejected orders to the quarantine table, exactly once.

    Each batch looks up the dimension snapshots as of its ingest dates, so late orders are validated
    like on-time ones and new snapshots are picked up as they land. Output is written as regular
    lake files because the metadata log of Spark's file sink would hide later batch writes from
    readers.
    """

    name = "silver"
    settings = UNSORTED_WRITE_CONF

    def __init__(
        self, lake: DataLake, orders: DataFrame, snapshots: RawSource | None = None
    ):
        super().__init__(lake, orders)
        self._snapshots = snapshots or lake

    def rows(self) -> DataFrame:
        return normalize_empty_strings(self.orders, ORDERS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_outputs() -> dict[Table, DataFrame]:
            dates = list_ingest_dates(batch_df)
            validation = Validation(
                batch_df, get_point_in_time_dimensions(self._snapshots, dates)
            ).precounted()
            return {
                QUARANTINED_ORDERS: rebalance_by_date(validation.rejected()),
                SILVER_SALES: rebalance_for_write(validation.sales(), dates),
            }

        with cached(batch_df):
            append_idempotently(
                self.lake, f"{self.folder}/appends/{batch_id}", build_outputs
            )

    def result(self) -> DataFrame:
        return self.lake.read(SILVER_SALES)
