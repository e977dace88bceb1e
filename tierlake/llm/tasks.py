"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import wraps
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.session import make_scratch_path, generate_unique_name
from tierlake.sources.filesystem import HadoopFileSystem

Columns = Mapping[str, Any]

# At this size, arrays holding a few values per byte of text still fit in the CPU cache.
SLICE_BYTES = 256 * 1024

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()

# Per-worker cache of the objects built by the most recent job.
_worker_cache: dict[str, dict[Hashable, Any]] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = f"{make_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.write(path, buffer.getvalue())
    sc.addPyFile(fs.qualified(path))
    _shipped_app_ids.add(sc.applicationId)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into contiguous row slices, each at most `slice_bytes` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def get_or_build(factory: Callable[..., Any], *args: Hashable) -> Any:
    """Return `factory(*args)`, cached across tasks until the worker runs a different job."""
    cache = next(iter(_worker_cache.values()), {})
    key = (factory, args)
    if key not in cache:
        cache[key] = factory(*args)
        _release_memory()
    return cache[key]


def _release_memory() -> None:
    """Return unused memory to the OS, so that reused workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _activate_job_cache(job_id: str) -> None:
    if job_id not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[job_id] = {}
        _release_memory()


def as_job(func: Callable[[Any], Any]) -> Callable[[Any], Any]:
    """Wrap a UDF so that its first call in a worker evicts objects cached by earlier jobs."""
    job_id = generate_unique_name("job")

    @wraps(func)
    def wrapper(values: Any) -> Any:
        _activate_job_cache(job_id)
        return func(values)

    return wrapper


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column name to array or list."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    job_id = generate_unique_name("job")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _activate_job_cache(job_id)
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to small batches of rows, sized by the byte length of their `text` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield func(batch[row_slice])

    return map_partitions(df, process_partition, schema)


def select_batch_columns(
    batch: pa.RecordBatch, names: Iterable[str], indices: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return the named columns of `batch`, optionally taking only the rows at `indices`."""
    return {
        name: batch[name] if indices is None else batch[name].take(indices)
        for name in names
    }


def build_list_array(lengths: np.ndarray, **fields: Any) -> pa.ListArray:
    """Build a list-of-structs array from the list lengths and the flattened field values."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), structs
    )
