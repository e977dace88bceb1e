"""Erasure of PII (name and city) for selected customers, preserving all rows and amounts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    when,
    xxhash64,
)

from tierlake.functions.money import from_cents, line_total_cents, total
from tierlake.functions.text import is_non_empty
from tierlake.operators.joins import lookup_join, measure_bytes
from tierlake.operators.loads import (
    UNSORTED_WRITE_CONF,
    rebalance_for_write,
    list_ingest_dates,
)
from tierlake.operators.stacking import union_with_label
from tierlake.plans.current import current_customers_table, customer_history_table
from tierlake.plans.deliveries import read_malformed_lines
from tierlake.schemas import CUSTOMERS, INGEST_DATE, RECEIPT_TABLES, SILVER_SALES, Table
from tierlake.session import checkpoint, run_concurrently, temporary_settings
from tierlake.sources.lake import DataLake
from tierlake.sources.staging import StagedChange, apply_pending_changes, staged_change
from tierlake.sources.versioned import NO_VERSION

_PII_COLUMNS = {
    CUSTOMERS: ("name", "city"),
    RECEIPT_TABLES[CUSTOMERS]: ("name", "city"),
    SILVER_SALES: ("name_customer", "city"),
}


class _ErasureTargets:
    """Customer IDs to erase, checkpointed before any writes since they may be derived from the lake."""

    def __init__(self, ids: DataFrame):
        distinct_ids_df = (
            ids.select(col("customer_id").cast("bigint")).dropna().distinct()
        )
        self._ids = checkpoint(distinct_ids_df.withColumn("erased", lit(True)))
        self._size = measure_bytes(self._ids)

    def marked(self, df: DataFrame, how: str = "left") -> DataFrame:
        return lookup_join(
            df, self._ids, ["customer_id"], how, self._size, null_safe=False
        )

    def blanked(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        redacted_cols = {name: when(isnull("erased"), col(name)) for name in columns}
        return self.marked(df).withColumns(redacted_cols).drop("erased")


def _redact_malformed_lines(
    lake: DataLake, change: StagedChange, targets: _ErasureTargets
) -> None:
    """Redact malformed lines in which any number is a target ID, since any field could be the ID."""
    numbers = array_distinct(regexp_extract_all("record", lit("-?[0-9]+"), 0))
    # Use a hash as the join key to avoid copying a long line for every number it contains.
    line_hash = xxhash64("record").alias("line")
    candidate_ids_df = read_malformed_lines(lake, CUSTOMERS).select(
        "folder", line_hash, explode(numbers).alias("id")
    )
    candidate_ids_df = candidate_ids_df.withColumn(
        "customer_id", col("id").try_cast("bigint")
    )
    matches_df = checkpoint(
        targets.marked(candidate_ids_df, "inner").drop("id", "customer_id").distinct()
    )
    matches_bytes = measure_bytes(matches_df)
    for (folder,) in matches_df.select("folder").distinct().collect():
        lines_df = lake.spark.read.parquet(f"{lake.root}/{folder}")
        folder_matches_df = matches_df.filter(col("folder") == folder)
        flagged_df = lookup_join(
            lines_df.select("*", line_hash),
            folder_matches_df,
            ["line"],
            "left",
            matches_bytes,
        )
        redacted_df = flagged_df.withColumn(
            "record", when(isnull("erased"), col("record"))
        )
        change.replace_undated(folder, redacted_df.select(lines_df.columns))


def erase_customers(lake: DataLake, ids: DataFrame) -> DataFrame:
    """Set name and city to null for every `customer_id` in `ids`, which can be of any size.

    Covers Raw, its receipts, Silver, and the current and historical customer tables. Malformed
    lines from customer files that contain a target ID keep their row, but their text is nulled.
    Only partitions with PII to erase are rewritten, so a repeated erasure rewrites none. Changes
    are staged first, so an interruption loses no data and a rerun finishes the work. Stored
    results of ad-hoc queries have arbitrary schemas and are not scanned.

    Returns post-erasure statistics for Raw customers and Silver, per table and ingest date.
    """
    apply_pending_changes(lake)
    targets = _ErasureTargets(ids)

    def stage_redaction(
        change: StagedChange, table: Table, columns: Sequence[str]
    ) -> None:
        pii_df = lake.read(table).filter(coalesce(*columns).isNotNull())
        if dates := list_ingest_dates(targets.marked(pii_df, "left_semi")):
            redacted_df = targets.blanked(lake.read(table, dates), columns)
            change.replace(table, rebalance_for_write(redacted_df, dates), dates)

    with temporary_settings(lake.spark, UNSORTED_WRITE_CONF), staged_change(
        lake, "erasure"
    ) as change:
        run_concurrently(
            lake.spark,
            *(
                partial(stage_redaction, change, *entry)
                for entry in _PII_COLUMNS.items()
            ),
        )
        _redact_malformed_lines(lake, change, targets)
    for table in (current_customers_table(lake), customer_history_table(lake)):
        if table.version != NO_VERSION:
            table.write(targets.blanked(table.read(), _PII_COLUMNS[CUSTOMERS]))
            # The previous version is retained on disk, so write again to overwrite its PII too.
            table.write(table.read())
    return _build_erasure_report(lake, targets)


def _build_erasure_report(lake: DataLake, targets: _ErasureTargets) -> DataFrame:
    silver_df = lake.read(SILVER_SALES).withColumnRenamed("name_customer", "name")
    combined_df = union_with_label(
        "table_name",
        {CUSTOMERS.name: lake.read(CUSTOMERS), SILVER_SALES.name: silver_df},
    )
    total_sales = when(
        col("table_name") == SILVER_SALES.name, from_cents(total(line_total_cents()))
    )
    return (
        targets.marked(combined_df)
        .groupBy("table_name", INGEST_DATE)
        .agg(
            count("*").alias("row_count"),
            count("erased").alias("erased_rows"),
            count_if(is_non_empty(col("name"))).alias("with_name"),
            count_if(is_non_empty(col("city"))).alias("with_city"),
            total_sales.alias("total_sales"),
        )
    )
