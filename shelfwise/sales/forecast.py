"""Short-term daily demand forecasting by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from shelfwise.functions.codes import category_code, is_sale
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import DateLike, day, days_between, start_of_day
from shelfwise.operators.joins import join_null_safe
from shelfwise.operators.movements import filter_by_date_range, join_units_to_products
from shelfwise.runtime.scratch import materialize

BASELINE_DAYS = 28
# 52 weeks, so year-over-year comparisons use the same weekday.
TRADING_YEAR_DAYS = 364
SMOOTHING_DAYS = 7
# Shrinks the seasonal factor towards 1. Last year's seasonality gets 50% weight when its
# baseline daily volume equals this many units.
SMOOTHING_PRIOR_UNITS = 300


def forecast_category_demand(
    ledger: DataFrame, products: DataFrame, start: DateLike, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily units per category from ``start``, using only earlier sales.

    The forecast is the category's daily mean over the last four weeks (``baseline_units``) times
    a daily seasonal index. For dates already in the ledger, ``actual_units`` holds the units
    sold, for backtesting.
    """
    offset = col("offset")
    sales = filter_by_date_range(
        ledger.filter(is_sale()), last=start_of_day(day(start) + horizon_days)
    )
    daily_sales = materialize(
        join_units_to_products(
            sales,
            products.select("product_id", category_code()),
            days_between(day(start), "transaction_date").alias("offset"),
        )
        .groupBy("category", offset)
        .agg(sum_or_zero("gross_units").alias("units"))
    )
    history = daily_sales.filter(offset < 0)
    baselines = (
        history.groupBy("category")
        .agg(_baseline_daily_units().alias("baseline_units"))
        .withColumn("offset", explode(sequence(lit(0), lit(horizon_days - 1))))
    )
    return (
        join_null_safe(baselines, daily_sales, ["category", "offset"], "left")
        .join(_daily_seasonal_index(history, horizon_days), "offset", "left")
        .select(
            "category",
            (day(start) + offset).alias("forecast_date"),
            coalesce("units", lit(0)).alias("actual_units"),
            "baseline_units",
            (col("baseline_units") * coalesce("day_index", lit(0))).alias(
                "forecast_units"
            ),
        )
    )


def _daily_seasonal_index(history: DataFrame, horizon_days: int) -> DataFrame:
    """Estimate each forecast day's demand relative to the baseline, pooling all categories.

    A day's *level* is its units divided by the median for its weekday. Expected demand is the
    weekday median times the recent level, scaled by the change in level over the same weeks last
    year. Medians are used throughout so that outliers, such as one-off wholesale orders, do not
    distort the next year's forecast.
    """
    offset, days_ahead, units, weekday_median = map(
        col, ("offset", "ahead", "units", "usual")
    )

    def median_level(start_offset: Column | int, end_offset: Column | int) -> Column:
        return median(
            when(offset.between(start_offset, end_offset), units / weekday_median)
        )

    weekday_units = F.max(when(pmod(offset - days_ahead, lit(7)) == 0, weekday_median))
    last_year_offset = days_ahead - TRADING_YEAR_DAYS
    last_year_units = weekday_units * median_level(
        last_year_offset - SMOOTHING_DAYS, last_year_offset + SMOOTHING_DAYS
    )
    last_year_baseline = weekday_units * median_level(
        -TRADING_YEAR_DAYS - BASELINE_DAYS, -TRADING_YEAR_DAYS - 1
    )
    seasonal_factor = (last_year_units + SMOOTHING_PRIOR_UNITS) / (
        last_year_baseline + SMOOTHING_PRIOR_UNITS
    )
    expected_units = (
        weekday_units
        * median_level(-BASELINE_DAYS, -1)
        * coalesce(seasonal_factor, lit(1))
    )
    return (
        history.groupBy(offset)
        .agg(F.sum(units).alias("units"))
        .filter(units > 0)
        .withColumn(
            "usual", median(units).over(Window.partitionBy(pmod(offset, lit(7))))
        )
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .groupBy(days_ahead)
        .agg(try_divide(expected_units, _baseline_daily_units()).alias("day_index"))
        .withColumnRenamed("ahead", "offset")
    )


def _baseline_daily_units() -> Column:
    return (
        sum_or_zero(when(col("offset") >= -BASELINE_DAYS, col("units"))) / BASELINE_DAYS
    )
