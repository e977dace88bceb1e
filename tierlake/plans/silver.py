"""Raw to Silver: validate orders, quarantine the invalid ones and enrich the rest."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tierlake.audits.reconciliation import count_rows_by_layer, load_report
from tierlake.operators.joins import get_broadcast_limit
from tierlake.operators.loads import UNSORTED_WRITE_CONF, rebalance_for_write
from tierlake.operators.quality import ORDER_RULES, Rule, Validation
from tierlake.plans.progress import RunConfig, mark_held, mark_started
from tierlake.schemas import (
    CUSTOMERS,
    INGEST_DATE,
    ORDERS,
    PRODUCTS,
    QUARANTINED_ORDERS,
    SILVER_SALES,
)
from tierlake.session import (
    get_scaled_shuffle_conf,
    run_concurrently,
    temporary_settings,
)
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import RawSource, get_latest_date

MAX_REJECT_RATE = 0.2

# Up to this many orders, the quarantine is small enough to leave uncompressed and open in an editor.
_PLAIN_TEXT_ORDERS = 1_000_000


def validate_loads(source: RawSource, dates: Sequence[str]) -> Validation:
    """Validate each load in `dates` against the dimension snapshots as of its ingest date."""
    return RunConfig().validation(source, dates)


def _daily_run_config(
    source: RawSource, rules: Sequence[Rule] = ORDER_RULES
) -> RunConfig:
    latest_snapshots = (
        (table.columns[0], get_latest_date(source, table))
        for table in (CUSTOMERS, PRODUCTS)
    )
    return RunConfig(tuple(rules), snapshots=tuple(latest_snapshots))


def validate_latest_load(source: RawSource) -> tuple[Validation, str]:
    """Return the latest load's validation and date.

    Uses each dimension's latest snapshot, whether it is older or newer than the load.
    """
    config = _daily_run_config(source)
    date = get_latest_date(source, ORDERS)
    return config.validation(source, [date]), date


def _join_settings(validation: Validation, orders: int) -> dict[str, str]:
    """Return shuffle settings scaled to the order count if any dimension is too large to broadcast.

    Joining a large dimension sorts the orders, which would spill with a fixed partition count.
    """
    spark = validation.rows.sparkSession
    if all(
        dim.size <= get_broadcast_limit(spark) for dim in validation.dimensions.values()
    ):
        return {}
    return get_scaled_shuffle_conf(spark, orders)


def _with_quarantine_compression(lake: DataLake, orders: int) -> DataLake:
    """Gzip the quarantine for large runs, as JSON repeats field names and labels in every record."""
    return (
        lake.gzipping(QUARANTINED_ORDERS.format)
        if orders > _PLAIN_TEXT_ORDERS
        else lake
    )


def _write_rejects(
    lake: DataLake, validation: Validation, dates: Sequence[str]
) -> None:
    with temporary_settings(lake.spark, UNSORTED_WRITE_CONF):
        lake.replace(
            QUARANTINED_ORDERS, rebalance_for_write(validation.rejected(), dates), dates
        )


def write_quarantine(
    lake: DataLake, validation: Validation, dates: Sequence[str]
) -> None:
    """Overwrite the quarantine partitions for `dates` with rejected orders and all their reasons."""
    mark_started(lake, dates, RunConfig.of(validation))
    _write_rejects(
        _with_quarantine_compression(lake, validation.rows.count()),
        validation.precounted(),
        dates,
    )


def write_silver(lake: DataLake, sales: DataFrame, dates: Sequence[str]) -> None:
    """Overwrite the Silver partitions for `dates` with `sales`."""
    with temporary_settings(lake.spark, UNSORTED_WRITE_CONF):
        lake.replace(SILVER_SALES, rebalance_for_write(sales, dates), dates)


def write_validated(
    lake: DataLake, validation: Validation, dates: Sequence[str]
) -> None:
    """Overwrite the quarantine and Silver partitions for `dates`.

    Each write scans the orders separately. At scale, a cache would spill and cost more than a scan.
    """
    mark_started(lake, dates, RunConfig.of(validation))
    validation, order_count = validation.precounted(), validation.rows.count()
    with temporary_settings(
        lake.spark, UNSORTED_WRITE_CONF | _join_settings(validation, order_count)
    ):
        rejected_df = rebalance_for_write(validation.rejected(), dates)
        run_concurrently(
            lake.spark,
            partial(
                _with_quarantine_compression(lake, order_count).replace,
                QUARANTINED_ORDERS,
                rejected_df,
                dates,
            ),
            partial(
                lake.replace,
                SILVER_SALES,
                rebalance_for_write(validation.sales(), dates),
                dates,
            ),
        )


def raw_to_silver(
    lake: DataLake, source: RawSource | None = None, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Process the latest load in `source` (default: the lake's Raw layer) and return its report."""
    source = source or lake
    config = _daily_run_config(source, rules)
    dates = [get_latest_date(source, ORDERS)]
    mark_started(lake, dates, config)
    validation = config.validation(source, dates)
    write_validated(lake, validation, dates)
    layer_dfs = (
        validation.rows,
        lake.read(SILVER_SALES, dates),
        lake.read(QUARANTINED_ORDERS, dates),
    )
    return load_report(*layer_dfs, rules=rules)


def write_gated(
    lake: DataLake,
    validation: Validation,
    dates: Sequence[str],
    max_reject_rate: float = MAX_REJECT_RATE,
) -> DataFrame:
    """Like `write_validated`, but withhold an entire load if it exceeds `max_reject_rate`.

    A high reject rate usually means a missing snapshot, and publishing the remaining rows would
    understate sales. All rejected orders are still quarantined. Returns each load's status.
    """
    mark_started(lake, dates, RunConfig.of(validation, max_reject_rate))
    validation = validation.precounted()
    raw_counts = count_rows_by_layer([INGEST_DATE], raw=validation.rows).toArrow()
    order_count = sum(raw_counts["raw_rows"].to_pylist())
    _write_rejects(_with_quarantine_compression(lake, order_count), validation, dates)
    reject_counts_df = count_rows_by_layer(
        [INGEST_DATE], rejected=lake.read(QUARANTINED_ORDERS, dates)
    )
    counts_df = (
        lake.spark.createDataFrame(raw_counts)
        .join(reject_counts_df, INGEST_DATE, "left")
        .fillna(0)
    )
    load_counts = counts_df.toArrow()
    threshold = Fraction(str(max_reject_rate))
    held_dates = [
        load[INGEST_DATE]
        for load in load_counts.to_pylist()
        if load["rejected_rows"] > threshold * load["raw_rows"]
    ]
    in_held_load = col(INGEST_DATE).isin(held_dates)
    # If an earlier run published a load that is now held, its Silver partition is truncated.
    never_published_dates = set(held_dates).difference(lake.dates(SILVER_SALES))
    with temporary_settings(
        lake.spark, get_scaled_shuffle_conf(lake.spark, order_count)
    ):
        sales_df = validation.of(validation.rows.filter(~in_held_load)).sales()
        write_silver(lake, sales_df, sorted(set(dates) - never_published_dates))
    for date in held_dates:
        mark_held(lake, date)

    silver_counts_df = lake.read(SILVER_SALES, dates).groupBy(INGEST_DATE).count()
    return (
        lake.spark.createDataFrame(load_counts)
        .join(silver_counts_df, INGEST_DATE, "left")
        .select(
            INGEST_DATE,
            col("raw_rows").alias("orders_read"),
            col("rejected_rows").alias("rejected"),
            when(in_held_load, "held").otherwise("published").alias("status"),
            coalesce("count", lit(0)).alias("silver_rows"),
        )
    )
