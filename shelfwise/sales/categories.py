"""Units sold and revenue by category and product name over a date range.

A range runs from 00:00 on ``start`` through 00:00 on ``end``, the *start* of that day.
To include the last day in full, pass the following day as ``end``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from shelfwise.functions.codes import category_code, normalize_code
from shelfwise.functions.dates import DateLike, day, start_of_day
from shelfwise.functions.money import from_cents, to_cents
from shelfwise.operators.movements import filter_by_date_range, product_sales
from shelfwise.operators.ranking import with_ranking_stats


def category_performance(
    ledger: DataFrame,
    products: DataFrame,
    category: str | None,
    start: DateLike | None,
    end: DateLike | None,
) -> DataFrame:
    """Return one category's sales by descending revenue, or no rows if any filter is None."""
    in_category = products.filter(
        normalize_code("category") == normalize_code(lit(category))
    )
    return _sales_by_product_name(ledger, in_category, start, end).orderBy(
        desc("total_revenue")
    )


def ranked_category_performance(
    ledger: DataFrame, products: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Rank product names by revenue within each category, in a single pass over the ledger."""
    categorized = products.dropna(subset=["category"]).withColumn(
        "category", category_code()
    )
    sales = _sales_by_product_name(ledger, categorized, start, end, "category")
    ranked = with_ranking_stats(
        sales, "total_revenue", spread_by="product_name", within=["category"]
    )
    return ranked.select(*sales.columns, col("rank").alias("revenue_rank"))


def _sales_by_product_name(
    ledger: DataFrame,
    products: DataFrame,
    start: DateLike | None,
    end: DateLike | None,
    *group_cols: str,
) -> DataFrame:
    units = col("gross_units")
    return (
        product_sales(
            filter_by_date_range(
                ledger, start_of_day(day(start)), start_of_day(day(end))
            ),
            products,
        )
        .groupBy(*group_cols, "product_name")
        .agg(
            F.sum(units).alias("total_units_sold"),
            from_cents(F.sum(units * to_cents("unit_price"))).alias("total_revenue"),
        )
    )
