"""Approximate distinct buyer counts and order value quantiles using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from shelfwise.functions.codes import category_code, is_non_cancelled_order
from shelfwise.functions.dates import month_label, month_start
from shelfwise.operators.order_lines import join_order_lines

# 2 ** 14 registers: at most 16 kB per sketch, with a standard error of about 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the exact line count and a HyperLogLog sketch of buyers per category and month.

    Sketches merge without double counting, so stored sketches can estimate distinct buyers for
    any set of categories and months without rescanning the orders.
    """
    customer_orders = orders.filter(is_non_cancelled_order()).select(
        "order_id", "customer_id", month_start("order_date").alias("period")
    )
    return (
        join_order_lines(
            order_items,
            customer_orders.dropna(),
            products.select("product_id", category_code()),
        )
        .groupBy("category", "period")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period", month_label("period"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers at the CELL, CATEGORY, PERIOD and TOTAL rollup levels."""
    all_categories = grouping("category") == 1
    all_periods = grouping("period") == 1
    level = (
        when(all_categories & all_periods, "TOTAL")
        .when(all_categories, "PERIOD")
        .when(all_periods, "CATEGORY")
        .otherwise("CELL")
    )
    return (
        sketches.cube("category", "period")
        .agg(
            level.alias("rollup_level"),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("rollup_level", "category", "period", "line_count", "buyers")
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order totals per warehouse and month.

    Each estimate is an observed total with a relative rank error of at most
    ``1 / QUANTILE_ACCURACY``.
    """
    amount = col("total_amount")
    return (
        orders.filter(is_non_cancelled_order())
        .dropna(subset=["order_date", "total_amount"])
        .groupBy("warehouse_id", month_start("order_date").alias("period"))
        .agg(
            count("*").alias("order_count"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            percentile_approx(amount, [*QUANTILES.values()], QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
        .withColumn("period", month_label("period"))
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("found")
    )
