"""Unpartitioned Parquet tables that can be safely overwritten with data read from themselves."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake.session import no_rows, get_shuffle_partitions, generate_unique_name
from tierlake.sources.filesystem import HadoopFileSystem
from tierlake.sources.registration import quote_identifier, quote_string_literal

NO_VERSION = -1
BUCKET_BYTES = 256 * 1024 * 1024

_VERSION_MARKER = "_VERSION_"
_BUCKETS_MARKER = "_BUCKETS_"


class VersionedTable:
    """A Parquet table whose writes alternate between two directories.

    Each write is committed by a version marker that is written last, so the current version stays
    readable during a write and survives a failed one. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._files = HadoopFileSystem(spark, path)
        self._folders = [self._files.qualified(f"{path}/{name}") for name in ("a", "b")]

    @property
    def version(self) -> int:
        return max(map(self._version_in, self._folders))

    def read(self) -> DataFrame:
        if self.version == NO_VERSION:
            return no_rows(self._spark, self._schema)
        return self._load(self._current_folder())

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write `df` as `version` (default: the next), unless the table has already reached it.

        Streaming jobs pass the batch ID as the version, which makes batch retries idempotent.
        """
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version > current_version:
            inactive_dir = min(self._folders, key=self._version_in)
            self._save(df.to(self._schema), inactive_dir)
            self._files.touch(f"{inactive_dir}/{_VERSION_MARKER}{version}")

    def _load(self, directory: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(directory)

    def _save(self, df: DataFrame, directory: str) -> None:
        df.write.mode("overwrite").parquet(directory)

    def _current_folder(self) -> str:
        return max(self._folders, key=self._version_in)

    def _version_in(self, directory: str) -> int:
        return self._marked_number(directory, _VERSION_MARKER, NO_VERSION)

    def _marked_number(self, directory: str, prefix: str, default: int) -> int:
        markers = (
            name for name in self._files.names(directory) if name.startswith(prefix)
        )
        return next((int(name.removeprefix(prefix)) for name in markers), default)


class BucketedTable(VersionedTable):
    """A versioned table with one row per `key`, bucketed so joins on that key do not shuffle it.

    The initial bucket count is the session's shuffle partition count. Once the average bucket size
    exceeds `bucket_bytes`, the next write repartitions the table into more buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self._bucket_bytes = bucket_bytes

    @property
    def buckets(self) -> int:
        default_buckets = get_shuffle_partitions(self._spark)
        return self._marked_number(
            self._current_folder(), _BUCKETS_MARKER, default_buckets
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition `df` with this table. `df` must be the result of aggregating by `key`."""
        if self.buckets == get_shuffle_partitions(self._spark):
            return df
        return df.repartition(self.buckets, self.key)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        # Bucketing requires a catalog table. It is external, so dropping it keeps the files.
        table_name = generate_unique_name("bucketed")
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _load(self, directory: str) -> DataFrame:
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self._schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({quote_identifier(self.key)}) INTO {self.buckets} BUCKETS "
                f"LOCATION {quote_string_literal(directory)}"
            )
            return self._spark.table(table_name)

    def _save(self, df: DataFrame, directory: str) -> None:
        num_buckets = self.buckets
        table_bytes = (
            0
            if self.version == NO_VERSION
            else self._files.size(self._current_folder())
        )
        if table_bytes > num_buckets * self._bucket_bytes:
            num_buckets = 2 * table_bytes // self._bucket_bytes
            df = df.repartition(num_buckets, self.key)
        with self._catalog_name() as table_name:
            writer = df.write.bucketBy(num_buckets, self.key).sortBy(self.key)
            writer.saveAsTable(
                table_name, format="parquet", mode="overwrite", path=directory
            )
        self._files.touch(f"{directory}/{_BUCKETS_MARKER}{num_buckets}")
