"""Forecast daily sales per state as a weekly trend multiplied by day-of-week seasonality.

The model is fitted on the full history, with older days and outliers downweighted. All steps after
the initial aggregation operate on one row per state and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tierlake.functions.dates import strict_date
from tierlake.functions.money import total
from tierlake.functions.text import is_non_empty
from tierlake.operators.measures import row_weight
from tierlake.session import checkpoint

HORIZON_DAYS = 28
BASELINE_DAYS = 28

# Half-life of the exponential decay applied to older weeks.
HALF_LIFE_WEEKS = 13

# Number of sales above which a state's own seasonality outweighs the all-state prior.
_SEASONALITY_PRIOR_SALES = 1000

# Weeks ramp up to full weight once a state's cumulative sales pass about this share of its total.
# This keeps spurious early dates from being treated as weeks of near-zero sales in a new state.
_OPENING_SHARE = 0.005

_NEARBY_WEEKS = 4
_DAYS_PER_WEEK = 7


def _weighted_daily_sales(history_df: DataFrame) -> DataFrame:
    """Return each state's daily sales since its first sale, with `recency` and `typicality` weights.

    Missing days are zero-filled in the last week and in every week with sales in any state.
    `typicality` downweights spikes relative to the rolling median for the same weekday.
    """
    day = col("day")
    week = col("week")
    sales = col("sales")
    history_df = history_df.withColumn("week", ceil(day / _DAYS_PER_WEEK))
    weeks = {0, *(row.week for row in history_df.select("week").distinct().collect())}
    states_df = history_df.groupBy("state_code").agg(
        F.min(week).alias("first_week"), F.sum(sales).alias("all_sales")
    )
    daily_df = (
        states_df.withColumn(
            "week", explode(expr(f"array({', '.join(map(str, weeks))})"))
        )
        .filter(week >= col("first_week"))
        .withColumn(
            "day",
            explode(
                sequence(
                    week * _DAYS_PER_WEEK - _DAYS_PER_WEEK + 1, week * _DAYS_PER_WEEK
                )
            ),
        )
        .join(history_df.drop("week"), ["state_code", "day"], "left")
        .fillna({"sales": 0})
        .withColumn("weekday", pmod(day, _DAYS_PER_WEEK))
    )
    cumulative_sales = F.sum(sales).over(Window.partitionBy("state_code").orderBy(week))
    ramp_up_weight = 1 / (
        1 + F.pow(_OPENING_SHARE * col("all_sales") / cumulative_sales, 4)
    )
    weekday_window = Window.partitionBy("state_code", "weekday").orderBy(week)
    nearby_sales = collect_list(sales).over(
        weekday_window.rangeBetween(-_NEARBY_WEEKS, _NEARBY_WEEKS)
    )
    rolling_median = get(sort_array("around"), (size("around") / 2).cast("int"))
    outlier_threshold = 1.5 * rolling_median + 3 * sqrt(rolling_median + 1)
    return daily_df.withColumn("around", nearby_sales).withColumns(
        {
            "recency": ramp_up_weight * F.pow(0.5, -week / HALF_LIFE_WEEKS),
            "typicality": F.pow(
                outlier_threshold / greatest(sales, outlier_threshold), 2
            ),
        }
    )


def _weekday_shares(daily_df: DataFrame) -> DataFrame:
    """Compute each weekday's share of weekly sales per state.

    Shares for low-volume states are shrunk towards the all-state shares.
    """
    weight = col("recency") * col("typicality")
    weighted_mean = F.sum(weight * col("sales")) / F.sum(weight)
    state_weekday_df = daily_df.groupBy("state_code", "weekday").agg(
        (weighted_mean * F.sum("recency")).alias("sales")
    )
    weekday_totals = dict(
        state_weekday_df.groupBy("weekday").agg(F.sum("sales") + 1).collect()
    )
    global_shares = [
        weekday_totals.get(weekday, 0) / (sum(weekday_totals.values()) or 1)
        for weekday in range(_DAYS_PER_WEEK)
    ]
    prior = get(lit(global_shares), col("weekday")) * _SEASONALITY_PRIOR_SALES
    state_sales = F.sum("sales").over(Window.partitionBy("state_code"))
    share = (col("sales") + prior) / (state_sales + _SEASONALITY_PRIOR_SALES)
    return state_weekday_df.select("state_code", "weekday", share.alias("share"))


def _fit_trends(daily_df: DataFrame) -> DataFrame:
    """Fit a weighted linear trend per state, returning its `slope` and its last-week `level`.

    Slopes that are small relative to the noise shrink towards 0. A large customer relocating causes
    a permanent level shift, so the fitted level is blended with the last week's sales according to
    the residual autocorrelation. Autocorrelated residuals also reduce the effective sample size
    for the slope.
    """
    sales = col("sales")
    week = col("week")
    residual = col("deviation")
    weight = col("recency")
    typicality = col("typicality")
    weekly_df = daily_df.groupBy("state_code", week, weight).agg(
        (F.sum(typicality * sales) / F.sum(typicality * col("share"))).alias("sales")
    )
    state_window = Window.partitionBy("state_code")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(state_window) / F.sum(weight).over(
            state_window
        )

    def shrink_slope(effective_sample_ratio: Column | float) -> Column:
        signal = col("fit") * greatest(col("freedom"), lit(0)) * effective_sample_ratio
        noise = greatest(1 - col("fit"), lit(0))
        return zeroifnull(col("slope") * try_divide(signal, signal + noise))

    x = col("x")
    y = col("y")
    previous = col("before")
    regression_stats = {
        "slope": try_divide(weighted_mean(x * y), weighted_mean(x * x)),
        "fit": try_divide(
            F.pow(weighted_mean(x * y), 2), weighted_mean(x * x) * weighted_mean(y * y)
        ),
        "freedom": F.sum(weight).over(state_window) / weighted_mean(weight) - 2,
    }
    residuals_df = (
        weekly_df.withColumns(
            {"x": week - weighted_mean(week), "y": sales - weighted_mean(sales)}
        )
        .withColumns(regression_stats)
        .withColumn("deviation", y - shrink_slope(1) * x)
        .withColumn(
            "before", lag(struct(residual, weight)).over(state_window.orderBy(week))
        )
    )
    # Estimate 1 - residual autocorrelation, using absolute values for robustness to rare jumps.
    abs_change_sum = F.sum(
        previous["recency"] * F.abs(residual - previous["deviation"])
    )
    abs_residual_sum = F.sum(previous["recency"] * F.abs(previous["deviation"]))
    reversion_rate = least(
        F.pow(try_divide(abs_change_sum, abs_residual_sum), 2) / 2, lit(1)
    )
    level = (max_by(sales, week) - reversion_rate * max_by(residual, week)).alias(
        "level"
    )
    trends_df = residuals_df.groupBy("state_code", *regression_stats).agg(
        reversion_rate.alias("fading"), level
    )
    effective_sample_ratio = col("fading") / (2 - col("fading"))
    return trends_df.select(
        "state_code", shrink_slope(effective_sample_ratio).alias("slope"), "level"
    )


def forecast_sales(
    sales: DataFrame, cutoff: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each state's daily sales count for the `horizon` days after `cutoff`.

    Only orders placed up to `cutoff` are used for training. Later orders are reported as
    `actual_sales`, so a past cutoff backtests the model against `baseline`, the recent daily average.
    """
    cutoff_date = lit(cutoff).cast("date")
    day = col("day")
    daily_df = checkpoint(
        sales.filter(is_non_empty(col("state")))
        .groupBy(
            col("state").alias("state_code"),
            datediff(strict_date(col("order_date")), cutoff_date).alias("day"),
        )
        .agg(F.sum(row_weight(sales)).alias("sales"))
    )
    history_df = daily_df.filter(day <= 0)
    weighted_df = checkpoint(_weighted_daily_sales(history_df).drop("around"))
    shares_df = _weekday_shares(weighted_df)
    baseline = total(when(day > -BASELINE_DAYS, col("sales"))) / BASELINE_DAYS
    weekly_forecast = col("level") + col("slope") * ceil(day / _DAYS_PER_WEEK)
    return (
        history_df.groupBy("state_code")
        .agg(baseline.alias("baseline"))
        .withColumn("day", explode(sequence(lit(1), lit(horizon))))
        .withColumn("weekday", pmod(day, _DAYS_PER_WEEK))
        .join(
            _fit_trends(weighted_df.join(shares_df, ["state_code", "weekday"])),
            "state_code",
            "left",
        )
        .join(shares_df, ["state_code", "weekday"], "left")
        .join(daily_df, ["state_code", "day"], "left")
        .select(
            "state_code",
            date_add(cutoff_date, day).alias("order_day"),
            coalesce("sales", lit(0)).alias("actual_sales"),
            "baseline",
            greatest(weekly_forecast * col("share"), lit(0.0)).alias("forecast"),
        )
    )
