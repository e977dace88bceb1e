"""Reports on rejected orders: counts, rejection reasons, revenue impact and resolution.

Most functions take *tagged* orders, the output of `Validation.tagged`. Those that take only
*rejected* orders also accept the stored quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from tierlake.functions.dates import days_between
from tierlake.functions.money import from_cents, line_total_cents, safe_divide, total
from tierlake.operators.dimensions import Dimension
from tierlake.operators.joins import HotKeys, lookup_join, measure_bytes
from tierlake.operators.quality import (
    BAD_QUANTITY,
    UNKNOWN_CUSTOMER,
    UNKNOWN_PRODUCT,
    Validation,
    failure_counts,
    is_rejected,
    concat_reasons,
)
from tierlake.operators.sampling import stratified_sample
from tierlake.operators.stacking import union_with_label
from tierlake.operators.synthetic import get_max_id, inject_anomalies
from tierlake.schemas import INGEST_DATE, REJECTION_REASONS
from tierlake.session import checkpoint

SAMPLE_SIZE = 20


def aggregate_quality_metrics(tagged_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate total, rejected and valid row counts, rule failures and reject rate by `keys`."""
    row_count = count("*")
    rejected_count = count_if(is_rejected())
    return tagged_df.groupBy(*keys).agg(
        row_count.alias("orders_read"),
        *failure_counts(),
        count_if(size(REJECTION_REASONS) > 1).alias("multi_reason"),
        rejected_count.alias("rejected"),
        (row_count - rejected_count).alias("valid"),
        count_if(~is_rejected() & isnull("quantity")).alias("null_quantity_valid"),
        safe_divide(rejected_count, row_count).alias("reject_rate"),
    )


def count_by_rejection_reasons(tagged_df: DataFrame) -> DataFrame:
    """Count rows by ingest date and rejection reasons. Valid rows have empty reasons."""
    grouped = tagged_df.groupBy(INGEST_DATE, concat_reasons().alias(REJECTION_REASONS))
    return grouped.agg(count("*").alias("order_rows"))


def compute_rejected_revenue(
    rejected_df: DataFrame, products: Dimension, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute the potential revenue of rejected orders by ingest date and rejection reasons.

    Only orders with a positive quantity and a known price contribute. If a product has multiple
    prices, the lowest is used.
    """
    min_prices_df = products.rows.groupBy(products.key, INGEST_DATE).agg(
        F.min("price").alias("price")
    )
    priced_df = products.reduced_to(min_prices_df).attach(rejected_df, "left", hot_keys)
    revenue_cents = when(col("quantity") > 0, line_total_cents())
    return priced_df.groupBy(
        INGEST_DATE, concat_reasons().alias(REJECTION_REASONS)
    ).agg(
        count("*").alias("order_rows"),
        count(revenue_cents).alias("priced_rows"),
        from_cents(total(revenue_cents)).alias("held_value"),
    )


def summarize_reject_resolution(validation: Validation) -> DataFrame:
    """Count rejected orders resolved by a later load, with the average delay, per ingest date.

    An order is resolved when it is resubmitted and passes validation. Only orders rejected at
    least once are tracked. They are aggregated to one row per order and ingest date, so the
    window partition used to find the next valid load is bounded by the number of loads.
    """
    validation = validation.precounted()
    group_keys = ["order_id", INGEST_DATE]
    reject_counts_df = checkpoint(
        validation.rejected().groupBy(group_keys).agg(count("*").alias("rejected"))
    )
    rejected_ids_df = reject_counts_df.select("order_id").dropna()
    size_bytes = measure_bytes(rejected_ids_df)
    matched_df = lookup_join(
        validation.rows,
        rejected_ids_df,
        ["order_id"],
        "left_semi",
        size_bytes,
        null_safe=False,
    )
    resubmitted_df = validation.of(matched_df).valid().select(group_keys)
    order_status_df = (
        reject_counts_df.unionByName(resubmitted_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            total("rejected").alias("rejected"),
            bool_or(isnull("rejected")).alias("passed"),
        )
    )
    rejected_count = col("rejected")
    has_id = isnotnull("order_id")
    later_loads_window = (
        Window.partitionBy("order_id")
        .orderBy(desc(INGEST_DATE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_valid_date = F.min(when(col("passed") & has_id, col(INGEST_DATE))).over(
        later_loads_window
    )
    wait_days = col("wait")
    resolved_count = total(when(wait_days.isNotNull(), rejected_count))
    return (
        order_status_df.withColumn(
            "wait", days_between(col(INGEST_DATE), next_valid_date)
        )
        .filter(rejected_count > 0)
        .groupBy(INGEST_DATE)
        .agg(
            total(rejected_count).alias("rejected"),
            resolved_count.alias("resolved"),
            total(when(~has_id, rejected_count)).alias("without_id"),
            total(when(has_id & wait_days.isNull(), rejected_count)).alias(
                "still_open"
            ),
            safe_divide(F.sum(wait_days * rejected_count), resolved_count).alias(
                "avg_wait_days"
            ),
        )
    )


def summarize_stored_outcomes(
    silver_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Count Silver and quarantine rows by ingest date and rejection reasons.

    Silver groups have empty reasons and are the only ones with `total_sales` populated.
    """
    dfs_by_layer = {
        "silver": silver_df.withColumn(REJECTION_REASONS, lit("")),
        "quarantine": quarantine_df.withColumn(REJECTION_REASONS, concat_reasons()),
    }
    total_sales = when(col("layer") == "silver", from_cents(total(line_total_cents())))
    grouped = union_with_label("layer", dfs_by_layer).groupBy(
        INGEST_DATE, REJECTION_REASONS, "layer"
    )
    return grouped.agg(
        count("*").alias("row_count"), total_sales.alias("total_sales")
    ).drop("layer")


def sample_rejected_orders(
    rejected_df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample rejected orders, stratified by ingest date and reasons so rare groups are included."""
    flattened_df = rejected_df.withColumn(REJECTION_REASONS, concat_reasons())
    return stratified_sample(
        flattened_df, [INGEST_DATE, REJECTION_REASONS], sample_size, seed
    )


def run_fault_injection(
    orders_df: DataFrame, customers: Dimension, products: Dimension, seed: int = 0
) -> DataFrame:
    """Inject faults into valid orders, revalidate them and compare injected and detected counts.

    `orders_df` should be read directly from files, so that row order and the generated row IDs
    are stable across task retries. The IDs let duplicate rows receive faults independently.
    """
    dimensions = (customers, products)
    validation = Validation(
        orders_df.withColumn("_row", monotonically_increasing_id()), dimensions
    )
    max_ids = [get_max_id(dimension.rows, dimension.key) for dimension in dimensions]
    injected_df = inject_anomalies(
        validation.valid(), *max_ids, identity=["_row"], seed=seed
    )
    unknown_key_labels = lit([UNKNOWN_CUSTOMER.label, UNKNOWN_PRODUCT.label])
    has_injected_fault = col("injected_quantity") | col("injected_key")
    return (
        validation.of(injected_df)
        .tagged()
        .agg(
            count("*").alias("orders"),
            count_if("injected_quantity").alias("injected_quantity"),
            count_if("injected_key").alias("injected_key"),
            count_if(array_contains(REJECTION_REASONS, BAD_QUANTITY.label)).alias(
                "detected_quantity"
            ),
            count_if(arrays_overlap(REJECTION_REASONS, unknown_key_labels)).alias(
                "detected_key"
            ),
            count_if(is_rejected()).alias("rejected"),
            count_if(has_injected_fault & ~is_rejected()).alias("missed"),
            count_if(~has_injected_fault & is_rejected()).alias("false_alarms"),
        )
    )
