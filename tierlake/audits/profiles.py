"""Raw data profiling to detect issues that the data quality rules do not catch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    grouping,
    inline,
    isnotnull,
    length,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tierlake.functions.dates import days_between, shift_calendar_date, strict_date
from tierlake.functions.money import total
from tierlake.schemas import INGEST_DATE

HOT_KEY_SHARE = 0.01

_SKETCH_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column by date: nulls, exact distinct count, range and empty or padded strings.

    A single scan computes value counts for all columns, and every metric is derived from them.
    """
    fields = [field for field in df.schema if field.name != INGEST_DATE]
    names = [field.name for field in fields]
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in names))
    value_counts_df = df.groupingSets(
        [[INGEST_DATE, name] for name in names], INGEST_DATE, *names
    ).agg(column_name.alias("_column"), F.count("*").alias("_rows"))

    # In each row, every profiled column outside that row's grouping set is null.
    def coalesce_by_type(data_type: type, cast_type: str):
        matching_columns = [
            col(field.name) for field in fields if isinstance(field.dataType, data_type)
        ]
        return coalesce(
            *(column.cast(cast_type) for column in [*matching_columns, lit(None)])
        )

    numeric_value = coalesce_by_type(NumericType, "double")
    string_value = coalesce_by_type(StringType, "string")
    is_not_null = greatest(lit(False), *(isnotnull(name) for name in names))
    is_string = col("_column").isin(
        [f.name for f in fields if isinstance(f.dataType, StringType)]
    )
    is_empty_or_padded = (
        (string_value == "") | string_value.startswith(" ") | string_value.endswith(" ")
    )
    count = col("_rows")
    return (
        value_counts_df.groupBy(INGEST_DATE, "_column")
        .agg(
            total(count).alias("row_count"),
            total(when(~is_not_null, count)).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(length(string_value)).cast("bigint").alias("max_length"),
            when(is_string, total(when(is_empty_or_padded, count))).alias(
                "untidy_count"
            ),
        )
        .withColumnRenamed("_column", "column_name")
    )


def profile_late_orders(orders_df: DataFrame, load_dates: Sequence[str]) -> DataFrame:
    """Report invalid and future order dates, late orders and exact median lag in days per load.

    An order is late if it is dated on or before the previous load in `load_dates`. The median
    comes from a histogram with one row per day of lag, which avoids sorting the orders.
    """
    load_date = col(INGEST_DATE)
    lag = col("lag")
    count = col("count")
    histogram_df = orders_df.groupBy(
        load_date, days_between(strict_date(col("order_date")), load_date).alias("lag")
    ).count()
    non_future_count = when(lag >= 0, count)
    load_window = Window.partitionBy(load_date)
    is_upper_half = F.sum(non_future_count).over(load_window.orderBy(lag)) * 2 >= F.sum(
        non_future_count
    ).over(load_window)
    days_since_previous_load = days_between(
        shift_calendar_date(load_date, load_dates, -1), load_date
    )
    return (
        histogram_df.withColumn("upper_half", is_upper_half)
        .groupBy(load_date)
        .agg(
            total(count).alias("order_rows"),
            total(when(lag.isNull(), count)).alias("bad_dates"),
            total(when(lag < 0, count)).alias("future_rows"),
            total(when(lag >= days_since_previous_load, count)).alias("late_rows"),
            F.min(when(col("upper_half"), lag)).alias("median_lag"),
            F.max(when(lag >= 0, lag)).alias("max_lag"),
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find keys that occur in at least `min_share` of rows, with estimated counts, in one scan.

    Keys below half of `min_share` are never reported. Each task builds a frequent-items sketch
    with error under a fifth of `min_share`, and only the sketches are shuffled. They are merged
    in two stages so that no task receives a sketch from every input file.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    grouped = df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS).groupBy(
        "_group"
    )
    sketches_df = grouped.agg(
        F.count("*").alias("_rows"),
        *(
            expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(name)
            for name in columns
        ),
    ).unpivot("_rows", list(columns), "key_column", "sketch")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        sketches_df.groupBy("key_column")
        .agg(top_items.alias("top"), F.sum("_rows").alias("total_rows"))
        .select("key_column", inline("top").alias("id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
    )
