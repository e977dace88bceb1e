"""Store token ids as Parquet list columns, laid out for selective reads.

A store has two tables. `tokens` holds one row per document, sorted by id within and across its
files. `shards` holds one row per file, with its id range and global token offset.
Small row groups and indexed pages let readers skip directly to individual documents, and the
metadata columns can be read without scanning the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, xxhash64

from tierlake.llm.tables import LOW_FOOTPRINT_WRITE_CONF, doc_id, text_or_empty
from tierlake.llm.tasks import Columns, get_or_build, map_partitions, iter_slices
from tierlake.llm.token_encoder import CachedEncoder
from tierlake.session import temporary_settings

_TOKEN_ROWS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)

_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class StorageLayout:
    """Parquet row group, page and encoding settings. Metadata columns are always delta-encoded."""

    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256
    dictionary: bool = True

    def options(self) -> dict[str, str | int]:
        # Version 2 pages fall back to delta encoding wherever no dictionary is used.
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.dictionary
            ).lower(),
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "compression": "zstd",
        }


class TokenStore:
    """A tokenized corpus stored in `directory`, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self.tokens_path = f"{directory}/tokens"
        self.shards_path = f"{directory}/shards"

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str,
        end_id: int = 0,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Encode every text, append `end_id`, and store the ids in ascending order of `doc_id`.

        `tokenizer_path` points to a `tokenizers` JSON file, which is only needed on the driver.
        The store must not exist yet. It is complete once `shards` is written.

        Null or empty text encodes to just `end_id`, and long texts are not truncated. Null ids
        sort first. Rows with duplicate ids are all stored, consecutively and each with its own
        start offset. Other columns are ignored, and empty input produces an empty store.
        """
        tokenizer_broadcast = self._spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            tokens_written = 0
            for batch in batches:
                for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                    ids = get_or_build(CachedEncoder, tokenizer_broadcast.value).encode(
                        batch["text"][row_slice], end_id
                    )
                    offsets = ids.offsets.to_numpy().astype(np.int64) + tokens_written
                    tokens_written = offsets[-1]
                    yield {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": batch["shard"][row_slice],
                        "shard_offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": ids,
                    }

        # The text hash breaks ties on id, and the input partition id lets duplicates span shards.
        texts_df = docs_df.select(
            doc_id(), text_or_empty(), spark_partition_id().alias("origin")
        )
        sort_keys = ["doc_id", "text_hash", "origin"]
        sharded_df = (
            texts_df.withColumn("text_hash", xxhash64("text"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text", spark_partition_id().alias("shard"))
        )
        tokens_df = map_partitions(sharded_df, encode_partition, _TOKEN_ROWS_SCHEMA)
        with temporary_settings(self._spark, LOW_FOOTPRINT_WRITE_CONF):
            tokens_df.write.options(**layout.options()).parquet(self.tokens_path)
        self._list_shards().write.parquet(self.shards_path)

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(_TOKEN_ROWS_SCHEMA).parquet(self.tokens_path)

    def _list_shards(self) -> DataFrame:
        shards_df = self._rows().groupBy("shard")
        shards_df = shards_df.agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
        return shards_df.withColumn("shard_start", cumulative_tokens - col("n_tokens"))

    def shards(self) -> DataFrame:
        """Return shard metadata: one row per file, and so at most one per write task."""
        return self._spark.read.parquet(self.shards_path)

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids`.

        Filters on `doc_id` are pushed down to skip row groups and pages, and unused columns are
        pruned.
        """
        shard_starts_df = broadcast(self.shards().select("shard", "shard_start"))
        start = (col("shard_start") + col("shard_offset")).alias("start")
        return (
            self._rows()
            .join(shard_starts_df, "shard")
            .select("doc_id", start, "n_tokens", "token_ids")
        )
