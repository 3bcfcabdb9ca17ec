"""Stock valuation at cost: point-in-time value, month-end value and inventory turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    sequence,
    when,
)

from shelfwise.functions.codes import category_code
from shelfwise.functions.dates import DateLike, TimestampLike, day, moment, month_start
from shelfwise.functions.money import from_cents, to_money, ratio, to_cents
from shelfwise.inventory.positions import (
    POSITION_KEY,
    compute_closing_balances,
    compute_daily_balances,
)
from shelfwise.operators.movements import (
    at_known_warehouses,
    filter_by_date_range,
    net_units,
)


def stock_valuation(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Return positive stock and its cost per location and product at ``as_of`` (default: now).

    Warehouses with the same name are treated as one location. Undated movements are excluded.
    """
    quantity = col("historical_quantity")
    return (
        filter_by_date_range(ledger, last=moment(as_of))
        .groupBy(*POSITION_KEY)
        .agg(F.sum(net_units()).alias("units"))
        .transform(at_known_warehouses, warehouses)
        .join(products, "product_id")
        .groupBy("location_name", "product_name", "sku", "unit_cost")
        .agg(F.sum("units").alias("historical_quantity"))
        .filter(quantity > 0)
        .withColumn("historical_value", to_money(quantity * col("unit_cost")))
        .drop("unit_cost")
    )


def month_end_stock_valuation(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Aggregate positive balances per warehouse at each month end from ``start`` to ``end``.

    To avoid exploding positions across all months, each position contributes metric deltas only
    for months with movements. The deltas are then summed into running totals per warehouse.
    """
    first_month = month_start(day(start))
    last_month = month_start(day(end))
    month = greatest(month_start("transaction_date"), first_month)
    costs = products.select("product_id", "unit_cost")
    balances = compute_closing_balances(
        ledger, costs, warehouses, month, last_day(last_month)
    )

    def build_metrics(balance: Column) -> dict[str, Column]:
        units = greatest(balance, lit(0))
        return {
            "products_in_stock": (units > 0).cast("long"),
            "products_with_cost": ((units > 0) & col("unit_cost").isNotNull()).cast(
                "long"
            ),
            "stock_quantity": units,
            "stock_cents": units * to_cents("unit_cost"),
        }

    closing = build_metrics(col("balance"))
    opening = build_metrics(col("balance") - col("change"))
    running_window = Window.partitionBy("warehouse_id").orderBy("period")
    unchanged_until = coalesce(
        add_months(lead("period").over(running_window), -1), last_month
    )
    months_covered = sequence("period", "until", expr("INTERVAL 1 MONTH"))
    return (
        balances.groupBy("warehouse_id", "period")
        .agg(*(F.sum(closing[name] - opening[name]).alias(name) for name in closing))
        .withColumns({name: F.sum(name).over(running_window) for name in closing})
        .withColumn("until", unchanged_until)
        .filter(col("products_in_stock") > 0)
        .withColumn("month", explode(months_covered))
        .select(
            last_day("month").alias("month_end"),
            "warehouse_id",
            "products_in_stock",
            "stock_quantity",
            when(col("products_with_cost") > 0, from_cents("stock_cents")).alias(
                "stock_value"
            ),
        )
    )


def inventory_turnover(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Return cost of goods sold divided by average stock value, per warehouse and category.

    The average covers daily closing balances from ``start`` through ``end``, treating negative
    balances as zero. Each balance is weighted by the number of days until its next change.
    """
    cost = col("unit_cost")
    num_days = datediff(day(end), day(start)) + 1
    products_with_cost = products.filter(cost.isNotNull()).select(
        "product_id", cost, category_code()
    )
    unit_days = greatest("balance", lit(0)) * col("days_held")
    return (
        compute_daily_balances(ledger, products_with_cost, warehouses, start, end)
        .groupBy(*POSITION_KEY, "category", cost)
        .agg(F.sum("sold").alias("sold"), F.sum(unit_days).alias("unit_days"))
        .groupBy("warehouse_id", "category")
        .agg(
            to_money(F.sum(col("sold") * cost)).alias("cogs"),
            F.sum(col("unit_days") * cost).alias("value_days"),
        )
        .withColumn("avg_stock_value", ratio("value_days", num_days))
        .withColumn("turnover", ratio(col("cogs") * num_days, "value_days"))
        .drop("value_days")
    )
