"""Filtering and aggregation of the inventory ledger before joining it to the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from shelfwise.functions.codes import is_sale
from shelfwise.functions.columns import ColumnOrName
from shelfwise.operators.joins import broadcast_if_tiny, lookup_join
from shelfwise.runtime.session import fits_broadcast

DAY_COLUMN = "transaction_day"


def net_units() -> Column:
    """Return a movement's signed quantity."""
    return col("quantity_change").cast("long")


def gross_units() -> Column:
    """Return a movement's absolute quantity."""
    return F.abs(net_units())


def movement_day() -> Column:
    return to_date("transaction_date")


def filter_by_date_range(
    ledger: DataFrame, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Return the movements from ``first`` to ``last`` inclusive; either bound may be omitted.

    Parquet has no usable statistics for timestamps without a time zone. A ledger stored by date
    has a date column for that reason, and filtering on it too lets the scan skip other days.
    """
    timestamp = col("transaction_date")
    day = col(DAY_COLUMN)
    time_filter = timestamp.isNotNull()
    day_filter = lit(True)
    if first is not None:
        time_filter = time_filter & (timestamp >= first)
        day_filter = day_filter & (day >= to_date(first))
    if last is not None:
        time_filter = time_filter & (timestamp <= last)
        day_filter = day_filter & (day <= to_date(last))
    if DAY_COLUMN in ledger.columns:
        ledger = ledger.filter(day.isNull() | day_filter)
    return ledger.filter(time_filter)


def sum_units_by_product(ledger: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Sum ``net_units`` and ``gross_units`` by product and any additional grouping columns."""
    return ledger.groupBy("product_id", *group_cols).agg(
        F.sum(net_units()).alias("net_units"), F.sum(gross_units()).alias("gross_units")
    )


def product_sales(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Return the catalogue columns and units sold for each known product that has a sale."""
    return sum_units_by_product(ledger.filter(is_sale())).join(products, "product_id")


def join_units_to_products(
    ledger: DataFrame,
    products: DataFrame,
    *group_cols: ColumnOrName,
    sum_first: bool = True,
) -> DataFrame:
    """Join ``net_units`` and ``gross_units`` to their products, ready for aggregation.

    A catalogue that can be broadcast is joined during the ledger scan, without a shuffle. For a
    larger one the ledger is pre-aggregated by product and ``group_cols``, which reduces a hot
    product to one row per group. If ``group_cols`` has too high a cardinality for that to justify
    its shuffle, disable ``sum_first``: hot products are then salted across many tasks.
    """
    if sum_first and not fits_broadcast(products):
        return sum_units_by_product(ledger, *group_cols).join(products, "product_id")
    return lookup_join(ledger, products, "product_id", spread_by="ledger_id").select(
        *products.columns,
        *group_cols,
        net_units().alias("net_units"),
        gross_units().alias("gross_units"),
    )


def at_known_warehouses(rows: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Keep the rows whose warehouse exists and add its ``location_name``."""
    locations = warehouses.select("warehouse_id", "location_name")
    return rows.join(broadcast_if_tiny(locations), "warehouse_id")
