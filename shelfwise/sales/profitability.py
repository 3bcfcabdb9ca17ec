"""Profitability reports by product, brand and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, when

from shelfwise.functions.codes import category_code, is_non_cancelled_order
from shelfwise.functions.money import from_cents, to_money, percent, to_cents
from shelfwise.operators.movements import product_sales
from shelfwise.operators.order_lines import join_order_lines


def product_profitability(
    ledger: DataFrame, products: DataFrame, min_units: int = 10
) -> DataFrame:
    """Compute list-price revenue, cost, profit and margin for products selling over ``min_units``.

    Variants with the same category, name, price and cost are grouped into one row. A sale booked
    with the wrong sign offsets other sales in ``units_sold``, but counts as sold in the monetary
    columns.
    """
    price = col("unit_price")
    cost = col("unit_cost")
    units = col("gross_units")
    return (
        product_sales(ledger, products)
        .groupBy("category", "product_name", price, cost)
        .agg(
            F.abs(F.sum("net_units")).alias("units_sold"),
            F.sum(units).alias("gross_units"),
        )
        .filter(col("units_sold") > min_units)
        .select(
            "category",
            "product_name",
            "units_sold",
            to_money(units * price).alias("total_revenue"),
            to_money(units * cost).alias("total_cost"),
            to_money(units * (price - cost)).alias("total_profit"),
            percent(price - cost, price).alias("margin_percent"),
        )
    )


def brand_profit_rollup(
    ledger: DataFrame, products: DataFrame, brands: DataFrame
) -> DataFrame:
    """Roll up profit per BRAND within each category, with CATEGORY subtotals and a grand TOTAL.

    Sales with a null quantity, price or cost are excluded, so totals reconcile across levels.
    """
    units = col("gross_units")
    price = to_cents("unit_price")
    cost = to_cents("unit_cost")
    rollup_level = (
        when(grouping("category") == 1, "TOTAL")
        .when(grouping("brand_id") == 1, "CATEGORY")
        .otherwise("BRAND")
    )
    return (
        product_sales(ledger, products.dropna(subset=["unit_price", "unit_cost"]))
        .filter(units.isNotNull())
        .withColumn("category", category_code())
        .rollup("category", "brand_id")
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum(units).alias("units_sold"),
            from_cents(F.sum(units * price)).alias("revenue"),
            from_cents(F.sum(units * (price - cost))).alias("profit"),
        )
        .join(brands, "brand_id", "left")
        .select(
            "rollup_level",
            "category",
            "brand_id",
            "brand_name",
            "units_sold",
            "revenue",
            "profit",
            percent("profit", "revenue").alias("margin_percent"),
        )
    )


def realized_margin(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare paid revenue with list revenue and compute the realized margin per product."""
    quantity = col("quantity")
    lines = join_order_lines(
        order_items.filter((quantity > 0) & col("final_price").isNotNull()),
        orders.filter(is_non_cancelled_order()).select("order_id"),
        products.select("product_id", "unit_price", "unit_cost").dropna(),
    )
    list_cents = col("listed")
    paid_cents = col("paid")
    cost_cents = col("cost")
    return (
        lines.groupBy("product_id")
        .agg(
            F.sum(quantity).alias("units_sold"),
            F.sum(quantity * to_cents("unit_price")).alias("listed"),
            F.sum(quantity * to_cents("final_price")).alias("paid"),
            F.sum(quantity * to_cents("unit_cost")).alias("cost"),
            count_if(col("final_price") < col("unit_cost")).alias("lines_below_cost"),
        )
        .select(
            "product_id",
            "units_sold",
            from_cents(list_cents).alias("list_revenue"),
            from_cents(paid_cents).alias("paid_revenue"),
            from_cents(paid_cents - cost_cents).alias("profit"),
            percent(list_cents - paid_cents, list_cents).alias("discount_percent"),
            percent(paid_cents - cost_cents, paid_cents).alias("margin_percent"),
            "lines_below_cost",
        )
    )
