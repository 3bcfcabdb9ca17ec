"""Build product price history (SCD Type 2) and value sales and stock at historical prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    hour,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from shelfwise.functions.codes import is_sale
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.money import to_money
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.movements import gross_units, net_units
from shelfwise.operators.ranking import with_earlier
from shelfwise.plans.merges import validate_price_list
from shelfwise.quality.screening import is_accepted
from shelfwise.runtime.scratch import materialize
from shelfwise.sources.table_set import Tables

_PERIOD_KEYS = ["product_id", "period_number"]


def price_history(tables: Tables, price_lists: DataFrame) -> DataFrame:
    """Return each product's maximal periods of constant price and cost, numbered from 1.

    The first period has the catalogue values and a null ``valid_from``. Each valid feed record for
    the product's SKU sets both values from its arrival time, with ties broken by highest ``feed_id``.
    ``valid_to`` is exclusive, and null for the last period.
    """
    prices = struct("unit_price", "unit_cost").alias("prices")
    price_updates = materialize(
        validate_price_list(price_lists, tables)
        .filter(is_accepted())
        .groupBy("sku", col("received_at").alias("at"))
        .agg(max_by(prices, "feed_id").alias("prices"))
    )
    product_skus = tables.products.select("product_id", "sku").dropna()
    price_events = tables.products.select("product_id", prices).unionByName(
        lookup_join(price_updates, product_skus, "sku", spread_by="at").drop("sku"),
        allowMissingColumns=True,
    )
    previous = col("previous")
    price_changes = materialize(
        _accumulate_by_product(
            price_events, {"previous": struct("at", "prices")}, combine=F.max
        )
        .filter(previous.isNull() | (previous["prices"] != col("prices")))
        .drop("previous")
    )
    periods = _accumulate_by_product(price_changes, {"earlier": lit(1)}).withColumn(
        "period_number", (col("earlier") + 1).cast("int")
    )
    period_ends = periods.select("product_id", col("period_number") - 1, "at").toDF(
        *_PERIOD_KEYS, "valid_to"
    )
    return periods.join(period_ends, _PERIOD_KEYS, "left").select(
        *_PERIOD_KEYS, col("at").alias("valid_from"), "valid_to", "prices.*"
    )


def value_at_historical_prices(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Value the sales and closing stock of each ``price_history`` period at that period's prices.

    Undated movements belong to the first period. So do movements before the earliest price change
    across all products, which are therefore pre-aggregated per product before sorting.
    """
    transaction_date = col("transaction_date")
    first_change_at = history.agg(F.min("valid_from")).scalar()
    movements = (
        ledger.filter(isnotnull("product_id"))
        .withColumn("at", when(transaction_date >= first_change_at, transaction_date))
        .groupBy("product_id", "at")
        .agg(
            F.sum(when(is_sale(), gross_units())).alias("units_sold"),
            F.sum(net_units()).alias("change"),
        )
    )
    period_starts = history.selectExpr("product_id", "valid_from AS at", "1 AS opens")
    events = materialize(movements.unionByName(period_starts, allowMissingColumns=True))
    period_number = (
        (col("opened") + coalesce("opens", lit(0))).cast("int").alias("period_number")
    )
    totals = (
        _accumulate_by_product(
            events, {"opened": col("opens")}, order_by=["at", desc("opens")]
        )
        .groupBy("product_id", period_number)
        .agg(*(sum_or_zero(name).alias(name) for name in ("units_sold", "change")))
    )
    periods = materialize(
        history.join(totals, _PERIOD_KEYS).withColumn("at", col("valid_from"))
    )
    units_sold = col("units_sold")
    closing_stock = col("opening_stock") + col("change")
    return _accumulate_by_product(periods, {"opening_stock": col("change")}).select(
        *history.columns,
        units_sold,
        to_money(units_sold * col("unit_price")).alias("revenue"),
        to_money(units_sold * col("unit_cost")).alias("cogs"),
        closing_stock.alias("closing_stock"),
        to_money(closing_stock * col("unit_cost")).alias("closing_value"),
    )


def _accumulate_by_product(df: DataFrame, values: dict, **options: object) -> DataFrame:
    hour_bucket = struct(to_date("at"), hour("at"))
    accumulate = partial(
        with_earlier, within=["product_id"], order_by=["at"], period=hour_bucket
    )
    return accumulate(df, values, **options)
