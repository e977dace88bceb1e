"""Ingestion of external files: CSV deliveries into Raw and archived rejects into quarantine."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, element_at, lit, split
from pyspark.sql.types import StringType

from tierlake.functions.dates import strict_date
from tierlake.functions.paths import extract_partition_value
from tierlake.operators.joins import lookup_join, measure_bytes
from tierlake.operators.loads import rebalance_by_date, list_ingest_dates
from tierlake.plans.ingest import land
from tierlake.schemas import (
    CUSTOMERS,
    INGEST_DATE,
    ORDERS,
    PRODUCTS,
    QUARANTINED_ORDERS,
    RECEIPT_TABLES,
    Table,
    build_schema,
)
from tierlake.session import checkpoint, no_rows, run_concurrently, generate_unique_name
from tierlake.sources.csv_files import (
    PLAIN_DIALECT,
    QUOTED_DIALECT,
    CsvDelivery,
    select_valid_records,
    in_feed,
)
from tierlake.sources.json_files import JsonArchive
from tierlake.sources.lake import DataLake
from tierlake.sources.staging import StagedChange, apply_pending_changes, staged_change

# CSV dialect of each source feed.
DIALECTS = {CUSTOMERS: QUOTED_DIALECT, PRODUCTS: QUOTED_DIALECT, ORDERS: PLAIN_DIALECT}

_UNREADABLE_PATH = "quarantine/unreadable"


def _new_errors_folder(lake: DataLake, purpose: str) -> str:
    return f"{lake.root}/{_UNREADABLE_PATH}/{generate_unique_name(purpose)}"


def read_malformed_lines(lake: DataLake, table: Table) -> DataFrame:
    """Read each `record` rejected from deliveries for `table`, with its root-relative `folder`."""
    errors_root = f"{lake.root}/{_UNREADABLE_PATH}"
    schema = build_schema(record=StringType())
    candidate_dirs = (
        f"{errors_root}/{name}/{table.name}" for name in lake.files.names(errors_root)
    )
    if not (existing_dirs := list(filter(lake.files.exists, candidate_dirs))):
        return no_rows(lake.spark, schema.add("folder", StringType()))
    delivery_name = element_at(split("_metadata.file_path", "/"), -3)
    folder = concat_ws("/", lit(_UNREADABLE_PATH), delivery_name, lit(table.name))
    return (
        lake.spark.read.schema(schema)
        .parquet(*existing_dirs)
        .withColumn("folder", folder)
    )


def _filter_files(
    files_df: DataFrame, condition: Column, rejects_path: str
) -> DataFrame:
    """Return the files matching `condition`, and write the paths of the rest to `rejects_path`."""
    files_df.filter(~condition).select("file_path").distinct().write.parquet(
        rejects_path
    )
    return files_df.filter(condition)


def _filter_dated_files(
    files_df: DataFrame, partition_key: str, errors_dir: str
) -> DataFrame:
    has_valid_date = strict_date(
        extract_partition_value(col("file_path"), partition_key)
    ).isNotNull()
    return _filter_files(files_df, has_valid_date, f"{errors_dir}/undated_files")


def _replace_partitions(
    change: StagedChange,
    table: Table,
    raw_df: DataFrame,
    receipts_df: DataFrame,
    dates: Sequence[str],
) -> None:
    change.replace(table, rebalance_by_date(raw_df), dates)
    change.replace(RECEIPT_TABLES[table], rebalance_by_date(receipts_df), dates)


def _upsert_by_file(
    lake: DataLake,
    change: StagedChange,
    table: Table,
    incoming_df: DataFrame,
    paths_df: DataFrame,
) -> None:
    """Stage an upsert keyed by source file: replace rows from resent files and append new ones."""
    paths_bytes = measure_bytes(paths_df)
    columns = table.folder_schema.fieldNames()

    def filter_receipts(dates: Sequence[str], how: str) -> DataFrame:
        receipts_df = lake.read(RECEIPT_TABLES[table], dates)
        return lookup_join(
            receipts_df, paths_df, ["file_path", INGEST_DATE], how, paths_bytes
        )

    resent_dates = list_ingest_dates(
        filter_receipts(list_ingest_dates(paths_df), "left_semi")
    )
    if resent_dates:
        unchanged_df = lake.read(table, resent_dates).exceptAll(
            filter_receipts(resent_dates, "left_semi").select(columns)
        )
        raw_df = unchanged_df.union(incoming_df.select(columns))
        _replace_partitions(
            change,
            table,
            raw_df,
            filter_receipts(resent_dates, "left_anti").unionByName(incoming_df),
            resent_dates,
        )
    for target in (table, RECEIPT_TABLES[table]):
        change.add(
            target,
            rebalance_by_date(incoming_df.filter(~col(INGEST_DATE).isin(resent_dates))),
        )


def ingest_deliveries(
    lake: DataLake, files_df: DataFrame, replace_dates: bool = False
) -> str:
    """Ingest the well-formed records of delivered CSV files into Raw.

    A new file is appended to its date partition. A file resent under the same path replaces its
    earlier records, unless it is empty or has an invalid header; other rows are unaffected. With
    `replace_dates`, the delivery instead overwrites every partition it has a valid record for.

    Raw is read strictly, so malformed input is filtered out here. Returns the errors directory,
    which holds the rejects per table, `undated_files`, and `unclaimed_files` that match no feed.
    """
    apply_pending_changes(lake)
    errors_dir = _new_errors_folder(lake, "delivery")
    files_df = _filter_dated_files(files_df, ORDERS.folder_key, errors_dir)
    matches_feed = reduce(operator.or_, map(in_feed, DIALECTS))
    files_df = _filter_files(files_df, matches_feed, f"{errors_dir}/unclaimed_files")

    def ingest_table(change: StagedChange, table: Table) -> None:
        parsed_df = CsvDelivery(files_df, table, DIALECTS[table]).sort_out(
            f"{errors_dir}/{table.name}"
        )
        valid_df = select_valid_records(parsed_df)
        if replace_dates:
            _replace_partitions(
                change, table, valid_df, valid_df, list_ingest_dates(valid_df)
            )
        else:
            paths_df = (
                parsed_df.filter("usable_file")
                .select("file_path", INGEST_DATE)
                .distinct()
            )
            _upsert_by_file(lake, change, table, valid_df, checkpoint(paths_df))

    with staged_change(lake, "delivery") as change:
        run_concurrently(
            lake.spark, *(partial(ingest_table, change, table) for table in DIALECTS)
        )
    return errors_dir


def import_archive(lake: DataLake, files_df: DataFrame) -> str:
    """Import archived rejects as the quarantine partitions for their dates, one record per line.

    The catalog and audits can then read them like any other partition. The files must come from
    outside this lake's quarantine. Returns the errors directory, which holds any unreadable input.
    """
    apply_pending_changes(lake)
    errors_dir = _new_errors_folder(lake, "archive")
    files_df = _filter_dated_files(files_df, QUARANTINED_ORDERS.folder_key, errors_dir)
    records_df = JsonArchive(files_df, QUARANTINED_ORDERS).load(
        f"{errors_dir}/{QUARANTINED_ORDERS.name}"
    )
    land(lake, QUARANTINED_ORDERS, records_df)
    return errors_dir
