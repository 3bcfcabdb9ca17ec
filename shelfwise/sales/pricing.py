"""Price elasticity of demand, estimated from discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_slope,
    var_pop,
    when,
)

from shelfwise.functions.codes import category_code, is_non_cancelled_order
from shelfwise.operators.order_lines import join_order_lines

MIN_PRICE_VARIANCE = 1e-6


def price_elasticity(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Fit an OLS regression of log(quantity) on log(paid price / list price) per category.

    An ``elasticity`` of -2 means that a 1% price cut sells about 2% more units. It is null if a
    category has fewer than ``min_lines`` order lines or near-zero variance in the price ratio.
    """
    lines = join_order_lines(
        order_items.filter((col("quantity") > 0) & (col("final_price") > 0)),
        orders.filter(is_non_cancelled_order()).select("order_id"),
        products.filter(col("unit_price") > 0).select(
            "product_id", "unit_price", category_code()
        ),
    )
    price_ratio = col("final_price").cast("double") / col("unit_price").cast("double")
    is_reliable = (count("*") >= min_lines) & (var_pop("x") >= MIN_PRICE_VARIANCE)
    return (
        lines.select(
            "category", log(price_ratio).alias("x"), log("quantity").alias("y")
        )
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            when(is_reliable, regr_slope("y", "x")).alias("elasticity"),
            when(is_reliable, regr_intercept("y", "x")).alias("intercept"),
        )
    )
