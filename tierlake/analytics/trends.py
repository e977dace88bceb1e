"""Sales trends by order date and between consecutive loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, substring, unix_date

from tierlake.functions.dates import strict_date
from tierlake.functions.money import from_cents, safe_divide
from tierlake.operators.measures import GOLD_KEYS, gold_measures, gold_totals
from tierlake.operators.versions import pair_with_previous
from tierlake.schemas import INGEST_DATE


def aggregate_by_month(sales_df: DataFrame) -> DataFrame:
    """Compute measures by order month, grouping missing or invalid dates under `unknown`."""
    month = substring(strict_date(col("order_date")).cast("string"), 1, len("yyyy-MM"))
    with_month_df = sales_df.withColumn("order_month", coalesce(month, lit("unknown")))
    return gold_measures(with_month_df, "order_month")


def rolling_revenue(sales_df: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-calendar-day and cumulative revenue per state and category.

    The windows run over daily totals, so each window partition has at most one row per day.
    """
    with_day_df = sales_df.withColumn("order_day", strict_date(col("order_date")))
    daily_df = gold_totals(with_day_df, "order_day").filter(isnotnull("order_day"))
    day_window = Window.partitionBy(*GOLD_KEYS).orderBy(unix_date("order_day"))
    frame_starts = {"revenue_7d": -6, "revenue_to_date": Window.unboundedPreceding}
    return daily_df.select(
        *GOLD_KEYS,
        "order_day",
        from_cents(col("cents")).alias("revenue"),
        *(
            from_cents(F.sum("cents").over(day_window.rangeBetween(start, 0))).alias(
                name
            )
            for name, start in frame_starts.items()
        ),
    )


def compare_revenue_between_loads(
    sales_df: DataFrame, load_dates: Sequence[str]
) -> DataFrame:
    """Compare each group's revenue with the previous load in `load_dates`, using 0 for no sales."""
    paired_df = pair_with_previous(
        gold_totals(sales_df, INGEST_DATE), GOLD_KEYS, ["cents"], load_dates
    )
    current_cents, previous_cents = (
        coalesce(col(f"{side}.cents"), lit(0)) for side in ("new", "old")
    )
    return paired_df.select(
        INGEST_DATE,
        *GOLD_KEYS,
        "previous_date",
        from_cents(current_cents).alias("revenue"),
        from_cents(previous_cents).alias("previous_revenue"),
        from_cents(current_cents - previous_cents).alias("change"),
        safe_divide(current_cents - previous_cents, previous_cents).alias(
            "change_ratio"
        ),
    )
