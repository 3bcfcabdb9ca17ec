"""Markdown optimisation to maximise clearance revenue from dead stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
)

from shelfwise.functions.codes import category_code, is_sale
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import TimestampLike, days_between, moment
from shelfwise.functions.money import from_cents, to_money, to_cents, integer_divide
from shelfwise.inventory.dead_stock import IDLE_DAYS, is_dead_stock
from shelfwise.inventory.markdowns import MARKDOWNS, SALE_DAYS, MarkdownResponse
from shelfwise.inventory.positions import POSITION_KEY
from shelfwise.operators.joins import broadcast_if_tiny, join_null_safe
from shelfwise.operators.movements import at_known_warehouses, gross_units, net_units
from shelfwise.runtime.scratch import materialize

# Smooth each position's sales rate with a prior of one unit sold in this many days, so that stock
# which has never sold still has non-zero demand.
PRIOR_DAYS_PER_UNIT = 90


def clearance_markdown_plan(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    elasticities: DataFrame,
    as_of: TimestampLike | None = None,
    *,
    response: MarkdownResponse | None = None,
    markdowns: Sequence[int] = MARKDOWNS,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Select the markdown with the highest expected revenue for each dead stock position.

    Expected units use the historical sell-through rate from ``response`` where available.
    Otherwise they use the position's lifetime sales rate multiplied by
    ``(1 - markdown) ** elasticity``, capped at the stock on hand. ``basis`` records which method
    was used. Ties go to the smaller markdown.

    ``elasticities`` comes from ``price_elasticity``; a category without an estimate falls back to
    the weighted mean of the others. A position without a positive list price is returned with a
    null recommendation.
    """
    valid_elasticities = materialize(elasticities.filter(col("elasticity").isNotNull()))
    weighted_mean = F.sum(col("elasticity") * col("line_count")) / F.sum("line_count")
    elasticity = coalesce(
        "elasticity", valid_elasticities.agg(weighted_mean).scalar(), lit(0.0)
    )

    def get_sell_through(markdown: Column) -> Column:
        return response.sell_through(markdown) if response else lit(None)

    def estimate_outcome(markdown: Column) -> Column:
        price = integer_divide(to_cents("unit_price") * (100 - markdown) + 50, lit(100))
        demand = col("daily_rate") * SALE_DAYS * F.pow(1 - markdown / 100, "elasticity")
        units = coalesce(
            get_sell_through(markdown) * col("units"), least(demand, "units")
        )
        basis = when(get_sell_through(markdown).isNull(), "ELASTICITY").otherwise(
            "PAST_MARKDOWNS"
        )
        return struct(
            (units * price).alias("cents"),
            (100 - markdown).alias("percent_kept"),
            price.alias("price"),
            units.alias("units"),
            basis.alias("basis"),
        )

    outcomes = transform(lit([*markdowns]), estimate_outcome)
    is_priced = col("unit_price") > 0
    positions = _get_dead_stock_positions(ledger, warehouses, as_of, idle_days).join(
        products.select("product_id", category_code(), "unit_price", "unit_cost"),
        "product_id",
    )
    if response:
        positions = response.beside(positions)
    return (
        join_null_safe(
            positions, broadcast_if_tiny(valid_elasticities), ["category"], "left"
        )
        .withColumn("elasticity", elasticity)
        .withColumn("unchanged", when(is_priced, estimate_outcome(lit(0))))
        .withColumn("best", when(is_priced, array_max(outcomes)))
        .select(
            *POSITION_KEY,
            "category",
            col("units").alias("stock_quantity"),
            to_money(col("units") * col("unit_cost")).alias("frozen_cash_value"),
            "unit_price",
            "elasticity",
            (100 - col("best.percent_kept")).alias("markdown_percent"),
            from_cents("best.price").alias("clearance_price"),
            col("best.units").alias("expected_units"),
            from_cents("best.cents").alias("expected_cash"),
            from_cents("unchanged.cents").alias("cash_without_markdown"),
            "best.basis",
        )
    )


def _get_dead_stock_positions(
    ledger: DataFrame,
    warehouses: DataFrame,
    as_of: TimestampLike | None,
    idle_days: int,
) -> DataFrame:
    """Return dead stock positions with ``units`` on hand and lifetime sales ``daily_rate``."""
    transaction_date = col("transaction_date")
    days_stocked = greatest(
        days_between(F.min(transaction_date), moment(as_of)), lit(0)
    )
    units_sold = sum_or_zero(when(is_sale(), gross_units()))
    positions = ledger.groupBy(*POSITION_KEY).agg(
        F.sum(net_units()).alias("units"),
        F.max(when(is_sale(), transaction_date)).alias("last_sale_at"),
        ((units_sold + 1) / (days_stocked + PRIOR_DAYS_PER_UNIT)).alias("daily_rate"),
    )
    return at_known_warehouses(
        positions.filter(is_dead_stock(as_of, idle_days)), warehouses
    )
