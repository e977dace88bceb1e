"""End-to-end orchestration: daily runs, backfills, redeliveries and failure recovery.

Each layer is written by a single Spark job, regardless of how many loads a run covers. If `source`
is given, Raw data is read from it instead of the lake. If `max_reject_rate` is given, loads that
exceed it are withheld from Silver and Gold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierlake.audits.reconciliation import load_report, reconcile_tables
from tierlake.functions.dates import checked_date
from tierlake.operators.loads import UNSORTED_WRITE_CONF
from tierlake.operators.quality import ORDER_RULES, Rule
from tierlake.operators.synthetic import BAD_QUANTITY_RATE, ORPHAN_KEY_RATE
from tierlake.plans.gold import silver_to_gold, write_gold
from tierlake.plans.ingest import ingest, ingest_generated, land
from tierlake.plans.progress import (
    RunConfig,
    get_pending_report_database,
    is_aggregated,
    is_validated,
    mark_reported,
    mark_report_pending,
    read_run_config,
    get_start_time,
    mark_started,
)
from tierlake.plans.silver import raw_to_silver, write_gated, write_validated
from tierlake.schemas import (
    GOLD_SALES,
    INGEST_DATE,
    ORDERS,
    QUARANTINED_ORDERS,
    SILVER_SALES,
    Table,
)
from tierlake.session import temporary_settings, generate_unique_name
from tierlake.sources.catalog import publish_tables, read_catalog_table, get_results_dir
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import RawSource, get_latest_date
from tierlake.sources.staging import apply_pending_changes


def run_pipeline(
    lake: DataLake,
    database: str,
    tables: Mapping[Table, DataFrame],
    rules: Sequence[Rule] = ORDER_RULES,
) -> DataFrame:
    """Ingest `tables`, process the latest load through every layer, then publish and audit it.

    Returns the stored run report. A failing stage raises, so downstream stages do not run.
    """
    ingest(lake, tables)
    date = get_latest_date(lake, ORDERS)
    mark_report_pending(lake, date, database)
    raw_to_silver(lake, rules=rules)
    silver_to_gold(lake)
    return _publish_and_audit(lake, database, date, read_run_config(lake, date))


def simulate_lake(
    lake: DataLake,
    database: str,
    customers: int,
    products: int,
    orders: int,
    date: str,
    quantity_rate: float = BAD_QUANTITY_RATE,
    key_rate: float = ORPHAN_KEY_RATE,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Simulate a daily run on synthetic data: ingest, build every layer, publish and reconcile.

    Returns the injected anomaly counts by type and the reconciliation of the catalog tables.
    """
    anomaly_counts_df = ingest_generated(
        lake, customers, products, orders, date, quantity_rate, key_rate, seed
    )
    process_loads(lake, [date])
    publish_tables(lake, database)
    return anomaly_counts_df, reconcile_tables(
        lake.spark, database, get_results_dir(lake), date
    )


def _publish_and_audit(
    lake: DataLake, database: str, date: str, terms: RunConfig
) -> DataFrame:
    """Publish the tables, then build the load's report from the catalog, store it and return it."""
    publish_tables(lake, database)
    snapshot_dates = dict(terms.snapshots)
    metadata_cols = [
        lit(date).alias(INGEST_DATE),
        lit(snapshot_dates["customer_id"]).alias("customers_date"),
        lit(snapshot_dates["product_id"]).alias("products_date"),
    ]
    layer_dfs = (
        read_catalog_table(lake.spark, database, table).filter(col(INGEST_DATE) == date)
        for table in (ORDERS, SILVER_SALES, QUARANTINED_ORDERS, GOLD_SALES)
    )
    report_df = load_report(*layer_dfs, rules=terms.rules).select(*metadata_cols, "*")
    path = f"{get_results_dir(lake)}/{generate_unique_name('run')}"
    report_df.write.parquet(path)
    mark_reported(lake, date)
    return lake.spark.read.schema(report_df.schema).parquet(path)


def process_loads(
    lake: DataLake,
    dates: Sequence[str],
    source: RawSource | None = None,
    terms: RunConfig = RunConfig(),
) -> None:
    """Overwrite the quarantine, Silver and Gold partitions for `dates`."""
    if not dates:
        return
    mark_started(lake, dates, terms)
    validation = terms.validation(source or lake, dates)
    if terms.max_reject_rate is None:
        write_validated(lake, validation, dates)
    else:
        write_gated(lake, validation, dates, terms.max_reject_rate)
    write_gold(lake, sorted(set(dates).intersection(lake.dates(SILVER_SALES))))


def backfill(
    lake: DataLake,
    first: str | None = None,
    last: str | None = None,
    source: RawSource | None = None,
    max_reject_rate: float | None = None,
    rules: Sequence[Rule] = ORDER_RULES,
) -> list[str]:
    """Process the loads from `first` to `last` inclusive (default: all) and return their dates.

    Each load is joined to the dimension snapshots as of its ingest date. Rejected orders are
    labeled with every rule they fail, in the order given by `rules`.
    """
    dates = [
        date
        for date in (source or lake).dates(ORDERS)
        if checked_date(first or date) <= date <= checked_date(last or date)
    ]
    process_loads(lake, dates, source, RunConfig(tuple(rules), max_reject_rate))
    return dates


def report_loads(
    lake: DataLake,
    dates: Sequence[str],
    source: RawSource | None = None,
    rules: Sequence[Rule] = ORDER_RULES,
) -> DataFrame:
    """Return the failure count per rule and a summary of the stored layers for each load."""
    layer_dfs = (
        lake.read(table, dates)
        for table in (SILVER_SALES, QUARANTINED_ORDERS, GOLD_SALES)
    )
    raw_df = (source or lake).read(ORDERS, dates)
    return load_report(raw_df, *layer_dfs, keys=[INGEST_DATE], rules=rules).orderBy(
        INGEST_DATE
    )


def reprocess_redelivered_loads(
    lake: DataLake,
    orders: DataFrame,
    max_reject_rate: float | None = None,
    rules: Sequence[Rule] = ORDER_RULES,
) -> list[str]:
    """Overwrite or add each load's partition in every layer and return the dates in `orders`."""
    with temporary_settings(lake.spark, UNSORTED_WRITE_CONF):
        dates = land(lake, ORDERS, orders)
    process_loads(lake, dates, terms=RunConfig(tuple(rules), max_reject_rate))
    return dates


def resume(
    lake: DataLake,
    source: RawSource | None = None,
    max_reject_rate: float | None = None,
    rules: Sequence[Rule] = ORDER_RULES,
) -> list[str]:
    """Resume an interrupted run and return the dates that needed processing.

    A load that was already started is completed with its recorded rules, reject threshold and
    snapshots. A load that was only ingested or re-ingested is processed as in `backfill`, using the
    arguments given here. Loads that were never started and predate the latest daily run are skipped.
    For an interrupted `run_pipeline`, the tables are also published and the report is stored.
    """
    apply_pending_changes(lake)
    run_configs = {
        date: read_run_config(lake, date) for date in (source or lake).dates(ORDERS)
    }
    daily_configs = {
        date: config
        for date, config in run_configs.items()
        if config and config.snapshots
    }
    latest_daily_date = max(daily_configs, default="")
    pending_dates_by_config: dict[RunConfig, list[str]] = defaultdict(list)
    for date, config in run_configs.items():
        is_skipped = date < latest_daily_date and get_start_time(lake, date) is None
        if not is_skipped and not is_validated(lake, date):
            pending_dates_by_config[
                config or RunConfig(tuple(rules), max_reject_rate)
            ].append(date)
    for config, dates in pending_dates_by_config.items():
        process_loads(lake, dates, source, config)
    stale_dates = [
        date for date in lake.dates(SILVER_SALES) if not is_aggregated(lake, date)
    ]
    write_gold(lake, stale_dates)
    for date, config in daily_configs.items():
        if database := get_pending_report_database(lake, date):
            _publish_and_audit(lake, database, date, config)
    return sorted(set(stale_dates).union(*pending_dates_by_config.values()))
