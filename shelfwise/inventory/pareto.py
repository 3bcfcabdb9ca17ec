"""ABC (Pareto) classification of products by cumulative share of revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfwise.functions.codes import is_sale
from shelfwise.functions.money import from_cents, percent, to_cents
from shelfwise.inventory.positions import POSITION_KEY
from shelfwise.operators.movements import (
    at_known_warehouses,
    net_units,
    product_sales,
    sum_units_by_product,
)
from shelfwise.operators.ranking import with_ranking_stats

# Upper limits on cumulative revenue share, in percent, for class A and class B.
A_LIMIT = 80
B_LIMIT = 95


def abc_classification(
    ledger: DataFrame, products: DataFrame, a_pct: int = A_LIMIT, b_pct: int = B_LIMIT
) -> DataFrame:
    """Classify each product name by cumulative revenue share, in descending order of revenue.

    Names with equal revenue share a class. A name that crosses a limit falls in the next class,
    so class A can be empty. If total revenue is zero or null, shares are null and every name is
    class C.
    """
    revenues = (
        product_sales(ledger, products)
        .groupBy("product_name")
        .agg(from_cents(F.sum(_revenue_cents())).alias("revenue"))
    )
    return with_ranking_stats(revenues, "revenue", spread_by="product_name").select(
        "product_name",
        "revenue",
        percent("revenue", "grand_total").alias("share_percent"),
        *_share_and_class(a_pct, b_pct),
    )


def class_a_products(classes: DataFrame) -> DataFrame:
    """Return the class A rows of ``abc_classification``; shares stay relative to all products."""
    return classes.filter(col("abc_class") == "A")


def abc_by_warehouse(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    a_pct: int = A_LIMIT,
    b_pct: int = B_LIMIT,
) -> DataFrame:
    """Classify each priced product within each warehouse, using only that warehouse's sales."""
    sales = sum_units_by_product(
        ledger.filter(is_sale() & net_units().isNotNull()), "warehouse_id"
    )
    revenues = (
        at_known_warehouses(sales, warehouses)
        .join(products.filter(col("unit_price").isNotNull()), "product_id")
        .select(*POSITION_KEY, from_cents(_revenue_cents()).alias("revenue"))
    )
    ranked = with_ranking_stats(
        revenues, "revenue", spread_by="product_id", within=["warehouse_id"]
    )
    return ranked.select(*POSITION_KEY, "revenue", *_share_and_class(a_pct, b_pct))


def _revenue_cents() -> Column:
    return -col("net_units") * to_cents("unit_price")


def _share_and_class(a_pct: int, b_pct: int) -> tuple[Column, Column]:
    running_total = col("running_total")
    grand_total = col("grand_total")

    def is_within(limit: int) -> Column:
        excess = running_total * 100 - grand_total * limit
        return when(grand_total > 0, excess <= 0).when(grand_total < 0, excess >= 0)

    abc_class = when(is_within(a_pct), "A").when(is_within(b_pct), "B").otherwise("C")
    return percent(running_total, grand_total).alias(
        "cumulative_share"
    ), abc_class.alias("abc_class")
