"""Select the load dates and dimension snapshots that a job reads from a lake or an extract."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.dimensions import Dimension
from tierlake.schemas import CUSTOMERS, INGEST_DATE, PRODUCTS, Table
from tierlake.session import run_concurrently


class RawSource(Protocol):
    spark: SparkSession

    def dates(self, table: Table) -> list[str]: ...

    def read(self, table: Table, dates: Iterable[str] | None = None) -> DataFrame: ...


class Dimensions(NamedTuple):
    customers: Dimension
    products: Dimension


def get_latest_date(source: RawSource, table: Table) -> str:
    dates = source.dates(table)
    if not dates:
        raise FileNotFoundError(
            f"{table.path} has no dated folder; run the stage that writes it"
        )
    return dates[-1]


def get_point_in_time_dimensions(
    source: RawSource,
    load_dates: Collection[str] | None = None,
    attributes: Collection[str] | None = None,
) -> Dimensions:
    """Return the customer and product dimensions as of each order's load date.

    Passing `load_dates` prunes the snapshots that none of those loads needs. Passing `attributes`
    prunes the other columns, which allows larger dimensions to be broadcast.
    """

    def get_snapshot_dates(table: Table) -> list[str] | None:
        if load_dates is None:
            return None
        dates = source.dates(table)
        positions = {bisect_right(dates, load_date) for load_date in load_dates}
        return [dates[position - 1] for position in positions if position]

    return _load_dimensions_with_stats(source, get_snapshot_dates, attributes)


def get_latest_dimensions(
    source: RawSource, attributes: Collection[str] | None = None
) -> Dimensions:
    """Return the latest snapshot of each dimension, to be used regardless of order date."""
    dimensions = _load_dimensions_with_stats(
        source, lambda table: source.dates(table)[-1:], attributes
    )
    return Dimensions(*(dimension.newest() for dimension in dimensions))


def get_pinned_dimensions(
    source: RawSource, snapshots: Mapping[str, str | None]
) -> Dimensions:
    """Return dimensions pinned to specific snapshots, to be used regardless of order date.

    `snapshots` maps each dimension's key column to a snapshot date, or None for an empty dimension.
    """
    dimensions = _load_dimensions_with_stats(
        source, lambda table: list(filter(None, [snapshots[table.columns[0]]])), None
    )
    return Dimensions(*(dimension.newest() for dimension in dimensions))


def _load_dimensions_with_stats(
    source: RawSource,
    get_snapshot_dates: Callable[[Table], list[str] | None],
    attributes: Collection[str] | None,
) -> Dimensions:
    def load_dimension(name: str, table: Table) -> Dimension:
        key, *attribute_cols = table.columns
        selected_cols = [
            column
            for column in attribute_cols
            if attributes is None or column in attributes
        ]
        df = source.read(table, get_snapshot_dates(table)).select(
            key, *selected_cols, INGEST_DATE
        )
        return Dimension.measure(name, key, df)

    return Dimensions(
        *run_concurrently(
            source.spark,
            partial(load_dimension, "customer", CUSTOMERS),
            partial(load_dimension, "product", PRODUCTS),
        )
    )
