"""Monthly revenue growth reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from shelfwise.functions.codes import category_code, is_sale
from shelfwise.functions.dates import month_label, month_number, month_start
from shelfwise.functions.money import from_cents, percent, to_cents
from shelfwise.operators.movements import filter_by_date_range, join_units_to_products


def monthly_sales_growth(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each month's revenue with the most recent earlier month that had sales.

    Undated sales are grouped into a null-period row that sorts first in the window.
    """
    monthly_revenue = _monthly_revenue(
        ledger, products.select("product_id", "unit_price")
    )
    revenue = col("revenue")
    prev_revenue = col("prev_month_revenue")
    trend = when(revenue > prev_revenue, "GROWTH").when(
        revenue < prev_revenue, "DECLINE"
    )
    return monthly_revenue.select(
        month_label("month").alias("period"),
        revenue,
        lag(revenue).over(Window.orderBy("month")).alias("prev_month_revenue"),
    ).withColumns(
        {
            "mom_growth_percent": _growth_percent(prev_revenue),
            "trend": trend.otherwise("STABLE"),
        }
    )


def category_monthly_growth(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category.

    Growth is null if the comparison month had no sales; there is no fallback to an earlier month.
    """
    catalogue = products.select("product_id", "unit_price", category_code())
    window = Window.partitionBy("category").orderBy(month_number("month"))

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(window.rangeBetween(-months, -months))

    return _monthly_revenue(filter_by_date_range(ledger), catalogue, "category").select(
        "category",
        month_label("month").alias("period"),
        "revenue",
        _growth_percent(lag_revenue(1)).alias("mom_growth_percent"),
        _growth_percent(lag_revenue(12)).alias("yoy_growth_percent"),
    )


def _monthly_revenue(
    ledger: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    revenue_cents = F.sum(col("net_units") * to_cents("unit_price"))
    month = month_start("transaction_date").alias("month")
    return (
        join_units_to_products(ledger.filter(is_sale()), products, month)
        .groupBy(*group_cols, "month")
        .agg(from_cents(F.abs(revenue_cents)).alias("revenue"))
    )


def _growth_percent(base_revenue: Column) -> Column:
    return percent(col("revenue") - base_revenue, base_revenue)
