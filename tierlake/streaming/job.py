"""Shared streaming infrastructure: checkpoints, triggers and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tierlake.operators.loads import UNSORTED_WRITE_CONF, list_ingest_dates
from tierlake.schemas import Table
from tierlake.session import no_rows, run_concurrently, temporary_settings
from tierlake.sources.lake import SUCCESS_MARKER, DataLake
from tierlake.sources.staging import StagedChange, apply_pending_changes


class StreamingJob(ABC):
    """Base class for jobs over a stream of `orders` from any source, such as `DataLake.stream`.

    Checkpoints and state tables are stored in the lake, so a new instance resumes where the
    previous one stopped. On restart Spark may replay the last micro-batch with the same batch ID
    and rows, so `write_batch` must be idempotent.
    """

    name: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, lake: DataLake, orders: DataFrame):
        self.lake = lake
        self.orders = orders
        self.folder = f"{lake.root}/streams/{self.name}"

    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `write_batch`."""
        return self.orders

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = self.rows().writeStream.outputMode(self.output_mode)
        return {"main": writer.foreachBatch(self.write_batch)}

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval` (e.g. "1 minute") or with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query clones the session when it starts, so the settings apply only to that query.
        with temporary_settings(self.orders.sparkSession, self.settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class BatchLog:
    """An append-only Parquet table partitioned by batch ID. A retry overwrites its own partition."""

    def __init__(
        self, lake: DataLake, path: str, schema: StructType, folders: Sequence[str] = ()
    ):
        self._lake = lake
        self._path = path
        self._schema = schema
        self._folders = folders

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"

    def _numbers(self) -> list[int]:
        dir_names = self._lake.files.data_files(self._path)
        return sorted(int(name.removeprefix("batch=")) for name in dir_names)

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.to(self._schema).write.partitionBy(*self._folders).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id)
        )
        self._lake.files.touch(f"{self._folder(batch_id)}/{SUCCESS_MARKER}")

    def _is_complete(self, batch_id: int) -> bool:
        return self._lake.files.exists(f"{self._folder(batch_id)}/{SUCCESS_MARKER}")

    def latest(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return next(filter(self._is_complete, reversed(self._numbers())), -1)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches by default, skipping any that are uncommitted."""
        batch_ids = self._numbers() if batch_id is None else [batch_id]
        paths = [self._folder(id_) for id_ in batch_ids if self._is_complete(id_)]
        if not paths:
            return no_rows(self._lake.spark, self._schema)
        reader = self._lake.spark.read.schema(self._schema).option(
            "basePath", self._path
        )
        return reader.parquet(*paths).select(self._schema.fieldNames())


def append_idempotently(
    lake: DataLake,
    staging_dir: str,
    build_outputs: Callable[[], Mapping[Table, DataFrame]],
) -> None:
    """Append the result of `build_outputs` to lake tables exactly once per `staging_dir`."""
    apply_pending_changes(lake)
    change = StagedChange(lake, staging_dir)
    if not change.is_ready:
        run_concurrently(
            lake.spark,
            *(partial(change.add, *output) for output in build_outputs().items()),
        )
    change.apply()


def replay_history(
    job: StreamingJob, feeds: Mapping[Table, DataFrame], num_runs: int = 2
) -> DataFrame:
    """Replay historical loads through a job that streams the `feeds` tables and return its result.

    Date partitions are written oldest first in `num_runs` chunks. After each chunk the job resumes
    from its checkpoint and processes all available data, as it would under a scheduler.
    """
    lake = job.lake
    dates_by_table = {table: set(list_ingest_dates(df)) for table, df in feeds.items()}
    all_dates = sorted(set().union(*dates_by_table.values()))
    for run in range(num_runs):
        run_dates = set(
            all_dates[
                len(all_dates)
                * run
                // num_runs : len(all_dates)
                * (run + 1)
                // num_runs
            ]
        )
        if run_dates:
            write_tasks = [
                partial(lake.replace, table, df, dates_by_table[table] & run_dates)
                for table, df in feeds.items()
            ]
            with temporary_settings(lake.spark, UNSORTED_WRITE_CONF):
                run_concurrently(lake.spark, *write_tasks)
            job.catch_up()
    return job.result()
