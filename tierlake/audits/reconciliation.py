"""Check that every Raw order appears exactly once downstream and that Gold totals match Silver.

The layers are unioned and counted in a single aggregation. Avoiding joins between layers means
duplicate rows cannot fan out, and each task partially aggregates its rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from tierlake.functions.dates import checked_date
from tierlake.functions.money import CENTS_TYPE, from_cents, line_total_cents, total
from tierlake.functions.text import is_non_empty
from tierlake.operators.quality import ORDER_RULES, Rule, failure_counts
from tierlake.operators.stacking import union_with_label
from tierlake.schemas import (
    CUSTOMERS,
    INGEST_DATE,
    LAKE_TABLES,
    ORDERS,
    PRODUCTS,
    QUARANTINED_ORDERS,
    SILVER_SALES,
    Table,
)
from tierlake.sources.catalog import read_catalog_table, run_statement
from tierlake.sources.registration import quote_identifier

PREVIEW_ROWS = 20


def _count_layer_rows(layer: str) -> Column:
    return count_if(col("layer") == layer)


def count_rows_by_layer(keys: Sequence[str], **layers: DataFrame) -> DataFrame:
    """Count rows grouped by `keys`, with one `<layer>_rows` column for each layer."""
    union_df = union_with_label(
        "layer", {name: df.select(*keys) for name, df in layers.items()}
    )
    return union_df.groupBy(*keys).agg(
        *(_count_layer_rows(name).alias(f"{name}_rows") for name in layers)
    )


def _compute_row_surplus(
    keys: Sequence[str],
    raw_df: DataFrame,
    silver_df: DataFrame,
    quarantine_df: DataFrame,
) -> DataFrame:
    counts_df = count_rows_by_layer(
        keys, raw=raw_df, silver=silver_df, quarantine=quarantine_df
    )
    surplus = col("silver_rows") + col("quarantine_rows") - col("raw_rows")
    return counts_df.withColumn("surplus", surplus)


def reconcile_loads(
    raw_df: DataFrame,
    silver_df: DataFrame,
    quarantine_df: DataFrame,
    date: str | None = None,
) -> DataFrame:
    """Reconcile row counts for each load, or only `date`. Skipped loads have negative `surplus`."""
    counts_df = _compute_row_surplus([INGEST_DATE], raw_df, silver_df, quarantine_df)
    if date is not None:
        counts_df = counts_df.filter(col(INGEST_DATE) == checked_date(date))
    return counts_df.withColumn("balanced", col("surplus") == 0)


def reconcile_orders(
    raw_df: DataFrame, silver_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Return orders whose combined Silver and quarantine row count differs from their Raw count."""
    counts_df = _compute_row_surplus(
        [INGEST_DATE, *ORDERS.columns], raw_df, silver_df, quarantine_df
    )
    return counts_df.filter(col("surplus") != 0)


def load_report(
    raw_df: DataFrame,
    silver_df: DataFrame,
    quarantine_df: DataFrame,
    gold_df: DataFrame | None = None,
    keys: Sequence[str] = (),
    rules: Sequence[Rule] = ORDER_RULES,
) -> DataFrame:
    """Report load metrics: rows read, failures per rule, rows written and total sales.

    Metrics are computed from the persisted layers. Accumulators updated during the writes would
    be cheaper, but they double-count when a stage is retried.
    """
    layers = {"raw": raw_df, "silver": silver_df, "quarantine": quarantine_df}
    gold_aggs = []
    if gold_df is not None:
        layers["gold"] = gold_df
        gold_aggs.append(_count_layer_rows("gold").alias("gold_rows"))
    raw_count = _count_layer_rows("raw")
    rejected_count = _count_layer_rows("quarantine")
    silver_count = _count_layer_rows("silver")
    sales_cents = total(when(col("layer") == "silver", line_total_cents()))
    return (
        union_with_label("layer", layers)
        .groupBy(*keys)
        .agg(
            raw_count.alias("orders_read"),
            *failure_counts(rules),
            rejected_count.alias("rejected"),
            (raw_count - rejected_count).alias("valid"),
            silver_count.alias("silver_rows"),
            from_cents(sales_cents).alias("total_sales"),
            *gold_aggs,
            (raw_count == silver_count + rejected_count).alias("balanced"),
        )
    )


def reconcile_revenue(sales_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Compare Silver and Gold revenue per load, and report sales excluded from Gold.

    Gold excludes sales with no state or no category, and stores revenue as rounded doubles. When
    a Gold value equals the rounded Silver total, the exact total is used instead so that rounding
    is not reported as a mismatch.
    """
    keys = [INGEST_DATE, "state", "category"]
    gold_revenue_df = gold_df.withColumnRenamed("state_code", "state").select(
        *keys, "revenue"
    )
    is_unpriced = (col("layer") == "silver") & (isnull("quantity") | isnull("price"))
    group_totals_df = (
        union_with_label("layer", {"silver": sales_df, "gold": gold_revenue_df})
        .groupBy(keys)
        .agg(
            total(line_total_cents()).alias("cents"),
            F.sum("revenue").alias("revenue"),
            count_if(is_unpriced).alias("unpriced"),
        )
    )
    cents, revenue = col("cents"), col("revenue")
    has_state = is_non_empty(col("state"))
    has_category = is_non_empty(col("category"))
    gold_cents = when(revenue == from_cents(cents), cents).otherwise(
        revenue.cast(CENTS_TYPE) * 100
    )
    revenue_exprs = {
        "silver_revenue": cents,
        "gold_revenue": gold_cents,
        "no_state_revenue": when(~has_state, cents),
        "no_category_revenue": when(has_state & ~has_category, cents),
    }
    return group_totals_df.groupBy(INGEST_DATE).agg(
        *(from_cents(total(expr)).alias(name) for name, expr in revenue_exprs.items()),
        total("unpriced").alias("unpriced_rows"),
    )


def reconcile_tables(
    spark: SparkSession, database: str, results_path: str, date: str | None = None
) -> DataFrame:
    """Reconcile catalog table row counts in SQL, for all dates or one, and save the result."""

    def build_layer_query(table: Table, layer: str) -> str:
        where_clause = (
            f" WHERE {table.folder_key} = '{checked_date(date)}'" if date else ""
        )
        return f"SELECT '{layer}' AS layer FROM {table.name}{where_clause}"

    statement = f"""
        SELECT count_if(layer = 'raw') AS raw_rows,
               count_if(layer = 'silver') AS silver_rows,
               count_if(layer = 'quarantine') AS quarantine_rows,
               count_if(layer <> 'raw') AS accounted_rows,
               count_if(layer = 'raw') = count_if(layer <> 'raw') AS balanced
        FROM ({build_layer_query(ORDERS, "raw")}
              UNION ALL {build_layer_query(SILVER_SALES, "silver")}
              UNION ALL {build_layer_query(QUARANTINED_ORDERS, "quarantine")})
    """
    return spark.read.parquet(
        run_statement(spark, statement, results_path, database).result_path
    )


def count_catalog_rows(
    spark: SparkSession, database: str, tables: Sequence[Table] = LAKE_TABLES
) -> DataFrame:
    """Count the rows in each catalog table by ingest date."""
    dates_by_table = {
        table.name: read_catalog_table(spark, database, table).select(INGEST_DATE)
        for table in tables
    }
    union_df = union_with_label("table_name", dates_by_table)
    return union_df.groupBy("table_name", INGEST_DATE).agg(
        count("*").alias("row_count")
    )


def summarize_lake_counts(spark: SparkSession, database: str) -> DataFrame:
    """Summarize all six catalog tables in one row: row counts, rejects by reason, Gold orders."""
    layers = {
        table.name: read_catalog_table(spark, database, table) for table in LAKE_TABLES
    }
    raw_count, quarantine_count, silver_count = (
        _count_layer_rows(table.name)
        for table in (ORDERS, QUARANTINED_ORDERS, SILVER_SALES)
    )
    return union_with_label("layer", layers).agg(
        raw_count.alias("raw_rows"),
        _count_layer_rows(CUSTOMERS.name).alias("customer_rows"),
        _count_layer_rows(PRODUCTS.name).alias("product_rows"),
        quarantine_count.alias("quarantine_rows"),
        *failure_counts(),
        silver_count.alias("silver_rows"),
        total("order_count").alias("gold_orders"),
        (raw_count == silver_count + quarantine_count).alias("balanced"),
    )


def compare_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two `count_catalog_rows` results, filling missing counts with 0."""
    before_counts_df = before_df.withColumnRenamed("row_count", "rows_before")
    after_counts_df = after_df.withColumnRenamed("row_count", "rows_after")
    return before_counts_df.join(
        after_counts_df, ["table_name", INGEST_DATE], "full"
    ).fillna(0)


def file_lineage(
    spark: SparkSession, database: str, preview: bool = False
) -> DataFrame:
    """Return each Raw order in the catalog with its source file.

    With `preview`, return an arbitrary subset of at most `PREVIEW_ROWS` rows.
    """
    lineage_df = spark.table(quote_identifier(database, ORDERS.name)).select(
        "order_id",
        INGEST_DATE,
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_size").alias("file_size_bytes"),
    )
    return lineage_df.limit(PREVIEW_ROWS) if preview else lineage_df
