"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.operators.joins import BROADCAST_LIMIT_CONF
from tierlake.schemas import Table
from tierlake.session import build_session, temporary_settings
from tierlake.sources.extract import EXTRACT_SCHEMAS
from tierlake.sources.lake import DataLake

# Treat every lookup table as too large to broadcast, as it would be in a large lake.
NO_BROADCAST_CONF = {BROADCAST_LIMIT_CONF: "0"}


def create_local_session(warehouse_dir: Path) -> SparkSession:
    spark = build_session(
        "tierlake-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Skip the optimizing JIT compiler: its overhead outweighs the gain on many tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema, or from a table's columns followed by `ingest_date`."""
    if isinstance(schema, str):
        return spark.createDataFrame(_to_arrow_table(rows, StructType.fromDDL(schema)))
    df = spark.createDataFrame(_to_arrow_table(rows, schema.folder_schema))
    return df.withColumnRenamed(schema.folder_key, "ingest_date")


def write_extract(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in EXTRACT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting lists to tuples so they are hashable."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result, with no floating-point tolerance."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return Spark's metrics for each stage it started."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long sessions quickly evict skipped stages. They did no work, so they are safe to omit.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def data_files(lake: DataLake, table: Table, date: str) -> set[Path]:
    return {path for path in to_local_path(lake.folder(table, date)).glob("[!_.]*")}


class SimulatedCrash(Exception):
    """A made-up crash."""


@contextmanager
def stopping(
    target: object,
    method_name: str,
    when: Callable[..., bool] = lambda *args: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject a crash at the first method call matching `when` and assert that the block raises it.

    The crash occurs before the method runs, or after it returns if `after` is set.
    """
    original = getattr(target, method_name)

    def inject_crash(*args):
        if not when(*args):
            return original(*args)
        if after:
            original(*args)
        raise SimulatedCrash("made-up crash")

    with patch.object(target, method_name, inject_crash), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield
