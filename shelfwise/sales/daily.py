"""Daily sales metrics and their moving averages.

Window functions run after aggregation, over one row per day, so window size depends on the
date range rather than the transaction volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from shelfwise.functions.codes import is_return, is_sale
from shelfwise.functions.dates import DateLike, day, start_of_day
from shelfwise.functions.money import (
    from_cents,
    percent,
    ratio,
    to_cents,
    integer_divide,
)
from shelfwise.operators.movements import (
    filter_by_date_range,
    movement_day,
    net_units,
    sum_units_by_product,
    join_units_to_products,
)

DAYS_PER_WEEK = 7

# Additive daily measures, which can be summed across any partitioning of the ledger.
DAILY_TOTAL_COLUMNS = ("revenue_cents", "cost_cents", "sold_items", "returned_items")
KPI_COLUMNS = (
    "report_date",
    "revenue",
    "gross_profit",
    "margin_percent",
    "moving_avg_rev_7d",
    "trend_status",
    "returned_items",
    "return_rate_percent",
)


def daily_sales_trends(
    ledger: DataFrame, window_rows: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compare daily units sold with their integer moving average, over days with sales only.

    Undated sales are grouped into a null-date row that sorts first in the window.
    """
    window = _trailing_window("sale_date", window_rows)
    moving_avg = integer_divide(
        F.sum("daily_qty").over(window), count("daily_qty").over(window)
    )
    return (
        ledger.filter(is_sale())
        .groupBy(movement_day().alias("sale_date"))
        .agg(F.abs(F.sum(net_units())).alias("daily_qty"))
        .withColumn("moving_avg_7days", moving_avg)
        .withColumn("status", _trend_status(col("daily_qty") > col("moving_avg_7days")))
    )


def daily_business_kpis(
    ledger: DataFrame, products: DataFrame, window_rows: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute daily revenue, profit, margin, trend and return rate for the executive dashboard.

    Every day with a movement of a known product gets a row, so a day with only deliveries has
    zero revenue and still counts towards the moving average.
    """
    return with_kpis(compute_daily_totals(ledger, products), window_rows).select(
        *KPI_COLUMNS
    )


def compute_daily_totals(
    ledger: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate ``DAILY_TOTAL_COLUMNS`` by ``report_date`` and the ledger's ``group_cols``.

    Only known products are included. Movements of other types contribute 0, so a total is null
    only if all its inputs are null.
    """
    prices = products.select("product_id", "unit_price", "unit_cost")
    report_date = movement_day().alias("report_date")
    units = col("gross_units")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        join_units_to_products(
            ledger,
            prices,
            *group_cols,
            report_date,
            "transaction_type",
            sum_first=False,
        )
        .groupBy(*group_cols, "report_date")
        .agg(
            sum_if(is_sale(), units * to_cents("unit_price")).alias("revenue_cents"),
            sum_if(is_sale(), units * to_cents("unit_cost")).alias("cost_cents"),
            sum_if(is_sale(), units).alias("sold_items"),
            sum_if(is_return(), col("net_units")).alias("returned_items"),
        )
    )


def with_kpis(totals: DataFrame, window_rows: int = DAYS_PER_WEEK) -> DataFrame:
    """Add ``KPI_COLUMNS`` to totals with one row per day. Rates with a zero denominator are 0."""
    window = _trailing_window("report_date", window_rows)
    revenue = col("revenue_cents")
    profit = revenue - col("cost_cents")
    window_revenue = F.sum(revenue).over(window)
    window_days = count(revenue).over(window)

    def percent_or_zero(numerator: Column, denominator: Column) -> Column:
        return when(denominator == 0, 0).otherwise(percent(numerator, denominator))

    return totals.withColumns(
        {
            "revenue": from_cents(revenue),
            "gross_profit": from_cents(profit),
            "margin_percent": percent_or_zero(profit, revenue),
            "moving_avg_rev_7d": ratio(window_revenue, window_days * 100),
            "trend_status": _trend_status(revenue * window_days > window_revenue),
            "return_rate_percent": percent_or_zero(
                col("returned_items"), col("sold_items")
            ),
        }
    )


def warehouse_daily_kpis(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Compute KPIs for every warehouse and calendar day from ``start`` through ``end``."""
    date_spine = warehouses.select(
        "warehouse_id", explode(sequence(day(start), day(end))).alias("report_date")
    ).filter(day(start) <= day(end))
    movements = filter_by_date_range(
        ledger, start_of_day(day(start)), start_of_day(day(end) + 1)
    )
    window = _trailing_window("report_date", DAYS_PER_WEEK).partitionBy("warehouse_id")
    revenue = col("revenue_cents")
    return (
        date_spine.join(
            compute_daily_totals(movements, products, "warehouse_id"),
            date_spine.columns,
            "left",
        )
        .fillna(0, list(DAILY_TOTAL_COLUMNS))
        .select(
            "warehouse_id",
            "report_date",
            "sold_items",
            "returned_items",
            from_cents(revenue).alias("revenue"),
            from_cents("cost_cents").alias("cogs"),
            from_cents(revenue - col("cost_cents")).alias("gross_profit"),
            ratio(F.sum(revenue).over(window), count("*").over(window) * 100).alias(
                "moving_avg_rev_7d"
            ),
        )
    )


def product_sales_anomalies(
    ledger: DataFrame,
    start: DateLike,
    end: DateLike,
    min_units: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Flag daily product sales more than ``factor`` times above or below the prior week's mean.

    A SPIKE requires at least ``min_units`` on the day; a DROP requires a daily mean of at least
    ``min_units`` over the prior week. A day without sales can only be a drop, and only after a
    high-volume week, so gap filling is limited to those days instead of generating a full date
    spine for every product.
    """
    sales = filter_by_date_range(
        ledger, start_of_day(day(start) - DAYS_PER_WEEK), start_of_day(day(end) + 1)
    ).filter(is_sale() & col("product_id").isNotNull())
    daily_sales = sum_units_by_product(
        sales, unix_date(movement_day()).alias("day")
    ).select(
        "product_id", "day", coalesce(F.abs("net_units"), lit(0)).alias("daily_qty")
    )

    window = Window.partitionBy("product_id").orderBy("day")
    epoch_day = col("day")
    units = col("daily_qty")
    prior_units = col("prior_7d_qty")
    is_high_volume = (
        F.sum(units).over(window.rangeBetween(1 - DAYS_PER_WEEK, 0))
        >= min_units * DAYS_PER_WEEK
    )
    fill_end = least(epoch_day + DAYS_PER_WEEK, lead(epoch_day).over(window) - 1)
    gap_filled_sales = (
        daily_sales.withColumn(
            "until", when(is_high_volume, fill_end).otherwise(epoch_day)
        )
        .withColumn("filled", explode(sequence(epoch_day, "until")))
        .select(
            "product_id",
            col("filled").alias("day"),
            when(col("filled") == epoch_day, units).otherwise(0).alias("daily_qty"),
        )
    )

    prior_week_sum = coalesce(
        F.sum(units).over(window.rangeBetween(-DAYS_PER_WEEK, -1)), lit(0)
    )
    is_spike = (units >= min_units) & (units * DAYS_PER_WEEK > prior_units * factor)
    is_drop = (prior_units >= min_units * DAYS_PER_WEEK) & (
        prior_units > units * factor * DAYS_PER_WEEK
    )
    return (
        gap_filled_sales.select(
            "product_id",
            date_from_unix_date(epoch_day).alias("sale_date"),
            units,
            prior_week_sum.alias("prior_7d_qty"),
        )
        .withColumn("anomaly", when(is_spike, "SPIKE").when(is_drop, "DROP"))
        .filter(
            col("anomaly").isNotNull() & col("sale_date").between(day(start), day(end))
        )
    )


def _trailing_window(date_column: str, num_rows: int) -> WindowSpec:
    return Window.orderBy(date_column).rowsBetween(1 - num_rows, Window.currentRow)


def _trend_status(is_above: Column) -> Column:
    return when(is_above, "ABOVE TREND").otherwise("BELOW TREND")
