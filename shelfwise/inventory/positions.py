"""Stock balances over time per position (one product at one warehouse)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, greatest, lead, when

from shelfwise.functions.codes import is_sale
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import DateLike, day, start_of_day
from shelfwise.operators.movements import (
    at_known_warehouses,
    filter_by_date_range,
    gross_units,
    movement_day,
    net_units,
)

POSITION_KEY = ("warehouse_id", "product_id")


def position_window(*extra_keys: str) -> WindowSpec:
    # Spark sorts fastest on its first key, so put the higher-cardinality column first.
    return Window.partitionBy("product_id", "warehouse_id", *extra_keys)


def compute_closing_balances(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    period: Column,
    last_day: Column,
    *measures: Column,
) -> DataFrame:
    """Return each known position's ``change`` and closing ``balance`` per ``period`` with movements.

    The ledger is pre-aggregated by period, so a position's window has at most one row per period
    regardless of its movement count.
    """
    changes = (
        filter_by_date_range(ledger, last=start_of_day(last_day + 1))
        .filter((movement_day() <= last_day) & net_units().isNotNull())
        .groupBy(*POSITION_KEY, period.alias("period"))
        .agg(F.sum(net_units()).alias("change"), *measures)
    )
    return (
        at_known_warehouses(changes, warehouses)
        .join(products, "product_id")
        .withColumn(
            "balance", F.sum("change").over(position_window().orderBy("period"))
        )
    )


def compute_daily_balances(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    start: DateLike,
    end: DateLike,
    **extra_units: Column,
) -> DataFrame:
    """Return each closing ``balance`` from ``start`` through ``end`` and its duration, ``days_held``.

    ``sold`` and any ``extra_units`` are summed over the day of the change. Earlier movements are
    rolled up into the balance for ``start``.
    """
    in_range = movement_day() >= day(start)
    unit_cols = {"sold": when(is_sale(), gross_units()), **extra_units}
    measures = (
        sum_or_zero(when(in_range, value)).alias(name)
        for name, value in unit_cols.items()
    )
    period = greatest(movement_day(), day(start))
    balances = compute_closing_balances(
        ledger, products, warehouses, period, day(end), *measures
    )
    next_change = coalesce(
        lead("period").over(position_window().orderBy("period")), day(end) + 1
    )
    return balances.withColumn("days_held", datediff(next_change, "period"))
