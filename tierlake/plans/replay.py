"""Replay quarantined orders against late-arriving customer and product records."""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame

from tierlake.operators.loads import (
    UNSORTED_WRITE_CONF,
    rebalance_for_write,
    rebalance_by_date,
    list_ingest_dates,
)
from tierlake.operators.quality import ORDER_RULES, Rule, Validation
from tierlake.plans.gold import write_gold
from tierlake.plans.progress import (
    is_aggregated,
    is_held,
    is_validated,
    read_run_config,
    get_start_time,
)
from tierlake.schemas import (
    GOLD_SALES,
    QUARANTINED_ORDERS,
    REJECTION_REASONS,
    SILVER_SALES,
)
from tierlake.session import (
    run_concurrently,
    temporary_settings,
    materialize_to_parquet,
)
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import RawSource, get_latest_dimensions
from tierlake.sources.staging import apply_pending_changes, staged_change


def _replayable_dates_by_rules(lake: DataLake) -> dict[tuple[Rule, ...], list[str]]:
    """Group quarantine dates by rule set, excluding held and partially written loads."""
    dates_by_rules = defaultdict(list, {ORDER_RULES: []})
    for date in lake.dates(QUARANTINED_ORDERS):
        is_interrupted = get_start_time(lake, date) is not None and not is_validated(
            lake, date
        )
        if not is_interrupted and not is_held(lake, date):
            config = read_run_config(lake, date)
            dates_by_rules[config.rules if config else ORDER_RULES].append(date)
    return dates_by_rules


def replay_quarantine(lake: DataLake, source: RawSource | None = None) -> DataFrame:
    """Revalidate quarantined orders against the latest snapshots and move valid ones to Silver.

    Released orders keep their ingest date, even if the load came from an archive and has no Silver
    partition yet. Orders that still fail keep their original rejection reasons. Silver is only
    appended to, so that write scales with the size of the quarantine. Stale Gold partitions are
    then rebuilt, which also completes an interrupted replay. Returns the released sales.
    """
    apply_pending_changes(lake)
    dimensions = get_latest_dimensions(source or lake)
    rename_map = {REJECTION_REASONS: "first_reasons"}
    validations = [
        Validation(
            lake.read(QUARANTINED_ORDERS, dates).withColumnsRenamed(rename_map),
            dimensions,
            rules,
        )
        for rules, dates in _replayable_dates_by_rules(lake).items()
    ]
    sales_df = reduce(
        DataFrame.union, (validation.sales() for validation in validations)
    )
    released_df = materialize_to_parquet(
        sales_df.to(SILVER_SALES.folder_schema), "released"
    )
    if dates := list_ingest_dates(released_df):
        rejected_df = reduce(
            DataFrame.union, (validation.rejected() for validation in validations)
        )
        remaining_df = rejected_df.drop(REJECTION_REASONS).withColumnRenamed(
            "first_reasons", REJECTION_REASONS
        )
        with (
            temporary_settings(lake.spark, UNSORTED_WRITE_CONF),
            staged_change(lake, "replay") as change,
        ):
            run_concurrently(
                lake.spark,
                partial(change.add, SILVER_SALES, rebalance_by_date(released_df)),
                partial(
                    change.replace,
                    QUARANTINED_ORDERS,
                    rebalance_for_write(remaining_df, dates),
                    dates,
                ),
            )
    write_gold(
        lake, [date for date in lake.dates(GOLD_SALES) if not is_aggregated(lake, date)]
    )
    return released_df
