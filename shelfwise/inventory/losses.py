"""Lost sales from stockouts, and the cost of inventory shrinkage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from shelfwise.functions.codes import ADJUSTMENT, DAMAGE, SALE, is_sale
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import DateLike, month_label, month_start
from shelfwise.functions.money import from_cents, percent, ratio, to_cents
from shelfwise.inventory.positions import POSITION_KEY, compute_daily_balances
from shelfwise.operators.movements import (
    at_known_warehouses,
    filter_by_date_range,
    net_units,
    join_units_to_products,
)

# Weight of the prior (the product's sales rate at other warehouses), in equivalent in-stock days.
PRIOR_DAYS = 28


def lost_sales(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Estimate lost sales for each active position with at least one stockout day.

    Starting from a position's first movement, a day is in stock if it has a positive opening
    balance or an inflow, and is otherwise a stockout day. The classification ignores whether
    anything sold, to avoid inflating the sales rate.

    ``daily_rate`` is the sales rate on in-stock days, smoothed towards the product's rate at other
    warehouses (0 if there is none). Lost units are the expected demand on stockout days minus
    ``sold_while_empty``, and are valued at list price. ``is_reliable`` is true if the position has
    at least ``PRIOR_DAYS`` in-stock days and its book stock never went negative.
    """
    prices = products.filter("is_active").select("product_id", "unit_price")
    inflow = when(~is_sale().eqNullSafe(True) & (net_units() > 0), net_units())
    days_held = col("days_held")
    units_sold = col("sold")
    balance = col("balance")
    is_in_stock = (balance - col("moved") > 0) | (col("received") > 0)
    in_stock_days = is_in_stock.cast("int") + when(
        balance > 0, days_held - 1
    ).otherwise(0)
    positions = (
        compute_daily_balances(
            ledger, prices, warehouses, start, end, moved=net_units(), received=inflow
        )
        .groupBy(*POSITION_KEY, "unit_price")
        .agg(
            F.sum(in_stock_days).alias("stocked_days"),
            F.sum(days_held - in_stock_days).alias("empty_days"),
            sum_or_zero(when(is_in_stock, units_sold)).alias("units_sold"),
            sum_or_zero(when(~is_in_stock, units_sold)).alias("sold_while_empty"),
            (F.min(balance) < 0).alias("went_negative"),
        )
    )

    def sum_other_warehouses(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("product_id")) - col(name)

    # The rate is kept as the fraction units / span, so that each result is rounded only once.
    other_days = greatest(sum_other_warehouses("stocked_days"), lit(1))
    rate_columns = {
        "units": col("units_sold") * other_days
        + PRIOR_DAYS * sum_other_warehouses("units_sold"),
        "span": (col("stocked_days") + PRIOR_DAYS) * other_days,
    }
    scaled_unmet_demand = col("units") * col("empty_days") - col(
        "sold_while_empty"
    ) * col("span")
    scaled_lost_units = greatest(scaled_unmet_demand, lit(0))
    return (
        positions.withColumns(rate_columns)
        .filter(col("empty_days") > 0)
        .withColumn("daily_rate", col("units") / col("span"))
        .withColumn("lost_units", ratio(scaled_lost_units, "span"))
        .withColumn(
            "lost_revenue", ratio(scaled_lost_units * col("unit_price"), "span")
        )
        .withColumn(
            "is_reliable", (col("stocked_days") >= PRIOR_DAYS) & ~col("went_negative")
        )
        .drop("unit_price", *rate_columns)
    )


def shrinkage_by_warehouse(
    ledger: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute damage and recount costs relative to cost of goods sold, per warehouse and month.

    Losses are positive, so a recount above the book stock reduces shrinkage.
    """
    transaction_type = col("transaction_type")
    movements = join_units_to_products(
        filter_by_date_range(ledger).filter(
            transaction_type.isin(SALE, DAMAGE, ADJUSTMENT)
        ),
        products.select("product_id", "unit_cost"),
        "warehouse_id",
        month_start("transaction_date").alias("period"),
        transaction_type,
    )

    def sum_cost(type_code: str, units: Column) -> Column:
        return from_cents(
            sum_or_zero(
                when(transaction_type == type_code, units * to_cents("unit_cost"))
            )
        )

    monthly_costs = movements.groupBy("warehouse_id", "period").agg(
        sum_cost(DAMAGE, -col("net_units")).alias("damage_cost"),
        sum_cost(ADJUSTMENT, -col("net_units")).alias("recount_cost"),
        sum_cost(SALE, col("gross_units")).alias("cogs"),
    )
    shrinkage_cost = col("damage_cost") + col("recount_cost")
    return (
        at_known_warehouses(monthly_costs, warehouses)
        .withColumn("period", month_label("period"))
        .select(
            *monthly_costs.columns,
            percent(shrinkage_cost, "cogs").alias("shrinkage_percent"),
        )
    )
