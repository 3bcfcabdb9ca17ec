"""Inventory ageing of the stock on hand at each warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from shelfwise.functions.dates import TimestampLike, days_between, moment
from shelfwise.functions.money import to_money
from shelfwise.inventory.positions import POSITION_KEY, position_window
from shelfwise.operators.movements import (
    at_known_warehouses,
    filter_by_date_range,
    net_units,
)


def stock_aging(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Split each position's stock into age buckets, assuming first in, first out (FIFO).

    Under FIFO, the remaining stock comes from the latest inflows. Inflows are aggregated per day
    and all outflows into one row, so each window partition is bounded by the number of days.
    """
    cutoff = moment(as_of)
    age = col("age")
    units = col("units")
    stock = col("stock_quantity")
    inflow_age = when(net_units() > 0, days_between("transaction_date", cutoff))
    flows = (
        filter_by_date_range(ledger, last=cutoff)
        .groupBy(*POSITION_KEY, inflow_age.alias("age"))
        .agg(F.sum(net_units()).alias("units"))
    )

    age_window = position_window().orderBy(age.asc_nulls_last())
    full_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    newer_units = col("newer_units")

    def sum_on_hand(in_bucket: Column) -> Column:
        return F.sum(when(in_bucket, least(units, stock - newer_units)).otherwise(0))

    aged_units = col("units_91_180") + col("units_over_180")
    return (
        at_known_warehouses(flows, warehouses)
        .join(products, "product_id")
        .withColumns(
            {
                "stock_quantity": F.sum(units).over(full_window),
                "newer_units": F.sum(units).over(age_window) - units,
            }
        )
        .filter(age.isNotNull() & (newer_units < stock))
        .groupBy(*POSITION_KEY, stock, "unit_cost")
        .agg(
            sum_on_hand(age <= 30).alias("units_0_30"),
            sum_on_hand(age.between(31, 90)).alias("units_31_90"),
            sum_on_hand(age.between(91, 180)).alias("units_91_180"),
            sum_on_hand(age > 180).alias("units_over_180"),
            F.max(age).alias("oldest_days"),
        )
        .withColumn("aged_value", to_money(aged_units * col("unit_cost")))
        .drop("unit_cost")
    )
