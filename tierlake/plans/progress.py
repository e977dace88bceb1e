"""Track each load's run configuration and processing status in the lake.

A partition is up to date if it was completed no earlier than both its upstream partition and the
start of the load's most recent run.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from tierlake.functions.dates import checked_date
from tierlake.operators.quality import ORDER_RULES, Rule, Validation, parse_rules
from tierlake.schemas import GOLD_SALES, ORDERS, QUARANTINED_ORDERS, SILVER_SALES, Table
from tierlake.sources.lake import DataLake
from tierlake.sources.raw import (
    RawSource,
    get_point_in_time_dimensions,
    get_pinned_dimensions,
)
from tierlake.sources.staging import apply_pending_changes

_HELD_MARKER = "_HELD"


@dataclass(frozen=True)
class RunConfig:
    """All settings that determine a load's outputs, recorded so a later job can reproduce them.

    `snapshots` pairs each dimension's key column with the snapshot date to use. If it is empty,
    each load is joined to the dimension snapshots as of its ingest date.
    """

    rules: tuple[Rule, ...] = ORDER_RULES
    max_reject_rate: float | None = None
    snapshots: tuple[tuple[str, str | None], ...] = ()

    @classmethod
    def of(
        cls, validation: Validation, max_reject_rate: float | None = None
    ) -> RunConfig:
        pinned_dims = (dim for dim in validation.dimensions.values() if dim.pinned)
        snapshots = tuple(
            (dim.key, max(dim.dates, default=None)) for dim in pinned_dims
        )
        return cls(tuple(validation.rules), max_reject_rate, snapshots)

    def validation(self, source: RawSource, dates: Sequence[str]) -> Validation:
        if self.snapshots:
            dimensions = get_pinned_dimensions(source, dict(self.snapshots))
        else:
            dimensions = get_point_in_time_dimensions(source, dates)
        return Validation(source.read(ORDERS, dates), dimensions, self.rules)


def _start_marker_path(lake: DataLake, date: str) -> str:
    return f"{lake.root}/_started/{checked_date(date)}"


def mark_started(lake: DataLake, dates: Sequence[str], config: RunConfig) -> None:
    """Write a start marker containing the run configuration for each load."""
    apply_pending_changes(lake)
    for date in dates:
        lake.files.write(
            _start_marker_path(lake, date), json.dumps(asdict(config)).encode()
        )


def get_start_time(lake: DataLake, date: str) -> int | None:
    """Return when the load's latest run started. Older outputs belong to a previous run."""
    return lake.files.modified_at(_start_marker_path(lake, date))


def read_run_config(lake: DataLake, date: str) -> RunConfig | None:
    """Return the load's latest run configuration, or None if it has not run since ingestion."""
    start_time = get_start_time(lake, date)
    if start_time is None or start_time < (lake.completed_at(ORDERS, date) or 0):
        return None
    payload = json.loads(lake.files.read(_start_marker_path(lake, date)) or "null")
    if not payload:
        return None
    snapshots = tuple(map(tuple, payload["snapshots"]))
    return RunConfig(
        parse_rules(payload["rules"]), payload["max_reject_rate"], snapshots
    )


def _report_marker_path(lake: DataLake, date: str) -> str:
    return f"{lake.root}/_reports_due/{checked_date(date)}"


def mark_report_pending(lake: DataLake, date: str, database: str) -> None:
    """Record that the load still needs to be published to `database` and audited."""
    lake.files.write(_report_marker_path(lake, date), database.encode())


def mark_reported(lake: DataLake, date: str) -> None:
    lake.files.touch(_report_marker_path(lake, date))


def get_pending_report_database(lake: DataLake, date: str) -> str | None:
    marker_path = _report_marker_path(lake, date)
    if not lake.files.exists(marker_path):
        return None
    return lake.files.read(marker_path).decode() or None


def mark_held(lake: DataLake, date: str) -> None:
    lake.files.touch(f"{lake.folder(QUARANTINED_ORDERS, date)}/{_HELD_MARKER}")


def is_held(lake: DataLake, date: str) -> bool:
    """Return whether the quality gate held the load. Reprocessing the load clears the marker."""
    return lake.files.exists(f"{lake.folder(QUARANTINED_ORDERS, date)}/{_HELD_MARKER}")


def _is_written_since(
    lake: DataLake, table: Table, date: str, *timestamps: int | None
) -> bool:
    completed_at = lake.completed_at(table, date)
    return completed_at is not None and all(
        completed_at >= (ts or 0) for ts in timestamps
    )


def is_validated(lake: DataLake, date: str) -> bool:
    upstream_times = (lake.completed_at(ORDERS, date), get_start_time(lake, date))
    return _is_written_since(lake, QUARANTINED_ORDERS, date, *upstream_times) and (
        _is_written_since(lake, SILVER_SALES, date, *upstream_times)
        or is_held(lake, date)
    )


def is_aggregated(lake: DataLake, date: str) -> bool:
    return _is_written_since(
        lake, GOLD_SALES, date, lake.completed_at(SILVER_SALES, date)
    )
