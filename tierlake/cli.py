"""Run data lake jobs from a shell or a scheduler: `python -m tierlake COMMAND LAKE ...`."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tierlake.audits.reconciliation import file_lineage, reconcile_tables
from tierlake.functions.dates import checked_date, today
from tierlake.operators.quality import ORDER_RULES, Rule, parse_rules
from tierlake.operators.synthetic import BAD_QUANTITY_RATE, ORPHAN_KEY_RATE
from tierlake.plans import (
    compaction,
    deliveries,
    erasure,
    gold,
    ingest,
    pipeline,
    replay,
    silver,
)
from tierlake.schemas import ORDERS, RAW_TABLES, Table
from tierlake.session import build_session
from tierlake.sources import catalog
from tierlake.sources.external import ExternalRawSource
from tierlake.sources.extract import Extract
from tierlake.sources.lake import BATCH_BYTES, DataLake
from tierlake.sources.raw import RawSource
from tierlake.sources.whole_files import read_delivered_files, read_whole_files
from tierlake.streaming.silver import SilverStream

_MAX_DISPLAY_ROWS = 100


def _load_rules(path: str) -> tuple[Rule, ...]:
    return parse_rules(json.loads(Path(path).read_text("utf-8")))


_ARGUMENTS = {
    "extract": {
        "help": "folder with raw_customers, raw_products and raw_orders as Parquet"
    },
    "files": {"help": "folder with LAYER/TABLE/key=DATE/NAME files"},
    "loads": {"help": "Parquet table with the complete loads to land again"},
    "database": {"help": "name of the catalog database"},
    "statement": {"help": "any Spark SQL statement"},
    "ids": {"help": "Parquet table with a column customer_id"},
    "--rules": {
        "type": _load_rules,
        "default": ORDER_RULES,
        "help": "JSON list of quality rules",
    },
    "--raw": {
        "help": "read Raw from CSV files that another tool wrote below this folder"
    },
    "--replace-dates": {
        "action": "store_true",
        "help": "the files are the whole of their dates",
    },
    "--quantity-rate": {"type": float, "default": BAD_QUANTITY_RATE},
    "--key-rate": {"type": float, "default": ORPHAN_KEY_RATE},
    "--batch-bytes": {"type": int, "default": BATCH_BYTES},
    "--customers": {"type": int, "default": 100},
    "--products": {"type": int, "default": 50},
    "--orders": {"type": int, "default": 500},
    "--seed": {"type": int, "default": 0},
    "--date": {"type": checked_date},
    "--first": {"type": checked_date, "help": "oldest load to process"},
    "--last": {"type": checked_date, "help": "newest load to process"},
    "--max-reject-rate": {
        "type": float,
        "help": "hold back loads above this share, such as 0.2",
    },
    "--target-bytes": {"type": int, "default": compaction.TARGET_FILE_BYTES},
    "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    "--warn-only": {
        "action": "store_true",
        "help": "report a failure instead of raising it",
    },
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _print_processed_dates(dates: Sequence[str]) -> None:
    print("Processed:", ", ".join(dates) or "nothing")


def _read_extract_tables(lake: DataLake, args: Namespace) -> dict[Table, DataFrame]:
    extract = Extract(lake.spark, args.extract)
    return {table: extract.table(table.name) for table in RAW_TABLES}


def _get_raw_source(lake: DataLake, args: Namespace) -> RawSource:
    return ExternalRawSource(lake.spark, args.raw) if args.raw else lake


def _get_generator_args(args: Namespace) -> tuple:
    row_counts = (args.customers, args.products, args.orders)
    return (
        *row_counts,
        args.date or today(),
        args.quantity_rate,
        args.key_rate,
        args.seed,
    )


def _generate(lake: DataLake, args: Namespace) -> None:
    """Ingest synthetic customers, products and orders with injected anomalies."""
    _show(ingest.ingest_generated(lake, *_get_generator_args(args)))


def _simulate(lake: DataLake, args: Namespace) -> None:
    """Run the pipeline on synthetic data and show injected faults and reconciliation results."""
    for report_df in pipeline.simulate_lake(
        lake, args.database, *_get_generator_args(args)
    ):
        _show(report_df)


def _ingest(lake: DataLake, args: Namespace) -> None:
    """Ingest an extract's customers, products and orders into Raw."""
    ingest.ingest(lake, _read_extract_tables(lake, args))


def _deliver(lake: DataLake, args: Namespace) -> None:
    """Validate delivered CSV files and ingest their well-formed records into Raw."""
    files_df = read_delivered_files(lake.spark, args.files)
    print("Faults:", deliveries.ingest_deliveries(lake, files_df, args.replace_dates))


def _import_archive(lake: DataLake, args: Namespace) -> None:
    """Import archived JSON rejects, in either layout, as the quarantine partitions for their dates."""
    print(
        "Faults:",
        deliveries.import_archive(lake, read_whole_files(lake.spark, args.files)),
    )


def _build_silver(lake: DataLake, args: Namespace) -> None:
    """Validate the latest load, writing valid rows to Silver and rejected rows to quarantine."""
    _show(silver.raw_to_silver(lake, _get_raw_source(lake, args), args.rules))


def _build_gold(lake: DataLake, args: Namespace) -> None:
    """Aggregate the latest Silver partition into Gold."""
    _show(gold.silver_to_gold(lake))


def _publish(lake: DataLake, args: Namespace) -> None:
    """Register the six tables and their date partitions in the catalog."""
    catalog.publish_tables(lake, args.database)


def _run(lake: DataLake, args: Namespace) -> None:
    """Ingest, validate, aggregate, publish and audit, in that order."""
    _show(
        pipeline.run_pipeline(
            lake, args.database, _read_extract_tables(lake, args), args.rules
        )
    )


def _backfill(lake: DataLake, args: Namespace) -> None:
    """Backfill a range of loads using the dimension snapshots as of each ingest date."""
    source = _get_raw_source(lake, args)
    dates = pipeline.backfill(
        lake, args.first, args.last, source, args.max_reject_rate, args.rules
    )
    _show(pipeline.report_loads(lake, dates, source, args.rules))


def _rerun(lake: DataLake, args: Namespace) -> None:
    """Replace redelivered loads in every layer."""
    loads_df = lake.spark.read.schema(ORDERS.folder_schema).parquet(args.loads)
    _print_processed_dates(
        pipeline.reprocess_redelivered_loads(
            lake, loads_df, args.max_reject_rate, args.rules
        )
    )


def _resume(lake: DataLake, args: Namespace) -> None:
    """Finish processing the loads left incomplete by an interrupted run."""
    _print_processed_dates(
        pipeline.resume(
            lake, _get_raw_source(lake, args), args.max_reject_rate, args.rules
        )
    )


def _replay(lake: DataLake, args: Namespace) -> None:
    """Replay quarantined orders that pass validation against the latest snapshots."""
    print("Sales added to Silver:", replay.replay_quarantine(lake).count())


def _erase(lake: DataLake, args: Namespace) -> None:
    """Erase the names and cities of the given customers from every layer."""
    _show(erasure.erase_customers(lake, lake.spark.read.parquet(args.ids)))


def _compact(lake: DataLake, args: Namespace) -> None:
    """Compact small files in Silver."""
    _show(compaction.compact_silver(lake, args.target_bytes))


def _stream(lake: DataLake, args: Namespace) -> None:
    """Stream unprocessed Raw order files into Silver and quarantine."""
    SilverStream(lake, lake.stream(ORDERS, args.batch_bytes)).catch_up()


def _reconcile(lake: DataLake, args: Namespace) -> int:
    """Check that Raw equals Silver plus quarantine; exit with 1 if not."""
    catalog.publish_tables(lake, args.database)
    result_df = reconcile_tables(
        lake.spark, args.database, catalog.get_results_dir(lake), args.date
    )
    _show(result_df)
    return 0 if result_df.first().balanced else 1


def _show_lineage(lake: DataLake, args: Namespace) -> None:
    """Show 20 Raw orders with their source files."""
    catalog.publish_tables(lake, args.database)
    _show(file_lineage(lake.spark, args.database, preview=True))


def _run_sql(lake: DataLake, args: Namespace) -> None:
    """Run a SQL statement against the lake's tables and save the result."""
    catalog.publish_tables(lake, args.database)
    results_dir = catalog.get_results_dir(lake)
    execution = catalog.run_statement(
        lake.spark,
        args.statement,
        results_dir,
        args.database,
        args.warn_only,
        args.format,
    )
    print(execution.status, execution.result_path or "")


_SIZE_OPTIONS = ("--customers", "--products", "--orders")
_GENERATOR_OPTIONS = (
    *_SIZE_OPTIONS,
    "--date",
    "--quantity-rate",
    "--key-rate",
    "--seed",
)

_COMMANDS = {
    "generate": (_generate, *_GENERATOR_OPTIONS),
    "simulate": (_simulate, "database", *_GENERATOR_OPTIONS),
    "ingest": (_ingest, "extract"),
    "deliver": (_deliver, "files", "--replace-dates"),
    "import-archive": (_import_archive, "files"),
    "silver": (_build_silver, "--rules", "--raw"),
    "gold": (_build_gold,),
    "publish": (_publish, "database"),
    "run": (_run, "database", "extract", "--rules"),
    "backfill": (
        _backfill,
        "--first",
        "--last",
        "--max-reject-rate",
        "--rules",
        "--raw",
    ),
    "rerun": (_rerun, "loads", "--max-reject-rate", "--rules"),
    "resume": (_resume, "--max-reject-rate", "--rules", "--raw"),
    "replay": (_replay,),
    "erase": (_erase, "ids"),
    "compact": (_compact, "--target-bytes"),
    "stream": (_stream, "--batch-bytes"),
    "reconcile": (_reconcile, "database", "--date"),
    "lineage": (_show_lineage, "database"),
    "sql": (_run_sql, "database", "statement", "--format", "--warn-only"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierlake", description="Jobs of a layered sales lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("lake", help="root folder or URI of the lake")
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(action=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return args.action(DataLake(build_session(), args.lake), args) or 0
