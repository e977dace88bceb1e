"""Read and write indexed WARC archives.

Tasks write WARC files and emit each record's location, which Spark commits as a Parquet index.
Readers filter the index, sort the selected entries and fetch nearby records in a single range
read. Only files listed in the index belong to the archive, so orphan files from failed tasks are
never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from tierlake.llm.groups import with_group_aggregates
from tierlake.llm.tables import Workspace, text_or_empty, workspace
from tierlake.llm.tasks import Columns, map_partitions
from tierlake.llm.warc_records import (
    RESPONSE,
    REVISIT,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from tierlake.operators.joins import lookup_join
from tierlake.session import get_shuffle_partitions
from tierlake.sources.filesystem import HadoopFileSystem

Record = dict[str, Any]

_METADATA_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset long, length long"
_RECORDS_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"

_BATCH_ROWS = 256
_BATCH_BYTES = 8 * 1024 * 1024


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def batch_records(records: Iterator[Record]) -> Iterator[Columns]:
    """Group records into columnar batches, flushing early at `_BATCH_BYTES` of payload."""
    for first_record in records:
        rows, batch_bytes = [], 0
        for record in chain([first_record], islice(records, _BATCH_ROWS - 1)):
            rows.append(record)
            batch_bytes += len(record["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                break
        yield {name: [row[name] for row in rows] for name in first_record}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def _write_files(
    pages: Iterator[Record], uri: str, date: str, file_bytes: int
) -> Iterator[Record]:
    """Write a task's pages to files unique to this task attempt and yield their index entries."""
    filesystem, directory = _resolve_filesystem(uri)
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(
            f"{directory}/{filename}", None, buffer_size=2**20
        ) as stream:
            offset = stream.write(build_warcinfo_record(filename, date))
            for page in chain([first_page], pages):
                length = stream.write(build_page_record(page, date))
                yield page | {
                    "payload": None,
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def coalesce_ranges(
    entries: Iterable[Record], max_gap: int, max_read: int
) -> Iterator[list[Record]]:
    """Group a file's sorted index entries so that each group can be fetched in one range read."""
    group: list[Record] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: Record) -> int:
    return entry["offset"] + entry["length"]


def _read_ranges(
    entries: Iterator[Record], uri: str, max_gap: int, max_read: int
) -> Iterator[Record]:
    filesystem, directory = _resolve_filesystem(uri)
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with filesystem.open_input_file(f"{directory}/{filename}") as file:
            for group in coalesce_ranges(file_entries, max_gap, max_read):
                start = group[0]["offset"]
                data = file.read_at(_end_offset(group[-1]) - start, start)
                for entry in group:
                    yield parse_page_record(
                        data[entry["offset"] - start : _end_offset(entry) - start]
                    )


def _assign_record_types(
    pages: DataFrame, min_bytes: int, scratch: Workspace
) -> DataFrame:
    """Mark each page as a response or a revisit, comparing digests rather than payloads."""
    join_keys = ["page_id", "payload_digest"]
    digests_df = scratch.store(
        pages.filter(col("payload_bytes") >= min_bytes).select(join_keys), "digests"
    )
    grouped_df = with_group_aggregates(
        digests_df, "payload_digest", refers_to=F.min("page_id")
    )
    revisits_df = grouped_df.filter(
        ~col("page_id").eqNullSafe(col("refers_to"))
    ).distinct()
    is_response = col("refers_to").isNull()
    return lookup_join(pages, revisits_df, join_keys, "left").withColumns(
        {
            "record_type": when(is_response, RESPONSE).otherwise(REVISIT),
            "payload": when(is_response, col("payload")),
        }
    )


class WebArchive:
    """An indexed WARC archive in `directory`, which must be accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        directory = HadoopFileSystem(spark, directory).qualified(directory)
        self.files_path = f"{directory}/files"
        self.index_path = f"{directory}/index"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 10**9,
    ) -> None:
        """Write a new archive with one record per row of `page_id`, `url` and `html`.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
        written as the response and the others as revisits of it. Files roll over once they reach
        `file_bytes`. Records are timestamped with `captured_at`, which defaults to now.

        A null `html` becomes an empty payload, and payloads are never truncated. The index stores
        each URL unchanged; the record stores it percent-encoded, or `about:blank` if null or empty.
        A page with a null id can be a revisit but is never the target of one. Rows with the same id
        and payload are each written, as the same record. Other columns are ignored, and empty input
        produces an empty index.
        """
        captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
        date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
        uri = self.files_path
        payload = text_or_empty("html").cast("binary")
        payloads_df = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
            F.length(payload).cast("long").alias("payload_bytes"),
            sha2(payload, 256).alias("payload_digest"),
        )
        with workspace(self._spark, "archive") as scratch:
            index_df = map_partitions(
                _assign_record_types(payloads_df, min_revisit_bytes, scratch),
                lambda batches: batch_records(
                    _write_files(_records(batches), uri, date, file_bytes)
                ),
                _INDEX_SCHEMA,
            )
            index_df.write.parquet(self.index_path)

    def index(self) -> DataFrame:
        """Return the index, with each record's metadata and its file, offset and length."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self.index_path)

    def read(
        self,
        predicate: Column | str | None = None,
        max_gap_bytes: int = 64 * 1024,
        max_read_bytes: int = 8 * 1024 * 1024,
    ) -> DataFrame:
        """Read and parse the records whose index entries match `predicate`.

        Records at most `max_gap_bytes` apart are coalesced into reads of up to `max_read_bytes`;
        a larger record is read on its own. A revisit has a null `payload` but keeps the size and
        digest of the original payload. Each response is validated against its digest.
        """
        entries_df = (
            self.index() if predicate is None else self.index().filter(predicate)
        )
        # An explicit partition count stops AQE from coalescing partitions of these small entries.
        ranges_df = (
            entries_df.select("file", "offset", "length")
            .repartitionByRange(get_shuffle_partitions(self._spark), "file", "offset")
            .sortWithinPartitions("file", "offset")
        )
        uri = self.files_path

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return batch_records(
                _read_ranges(_records(batches), uri, max_gap_bytes, max_read_bytes)
            )

        return map_partitions(ranges_df, read_partition, _RECORDS_SCHEMA)
