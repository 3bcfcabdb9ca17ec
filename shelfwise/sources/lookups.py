"""Queries that the storage layouts in ``shelfwise.sources.database`` are optimized for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfwise.functions.dates import DateLike, day
from shelfwise.functions.money import from_cents, to_cents
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.movements import DAY_COLUMN


def customer_histories(orders: DataFrame) -> DataFrame:
    """Return the order count, date range and total amount per customer.

    Orders of every status are included, and guest orders form a single group.
    """
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        from_cents(F.sum(to_cents("total_amount"))).alias("total_amount"),
    )


def daily_movements(
    ledger_by_date: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Return movement count and net quantity per day and type, from ``start`` through ``end``."""
    movements = ledger_by_date.filter(col(DAY_COLUMN).between(day(start), day(end)))
    return _movement_totals(movements, DAY_COLUMN, "transaction_type")


def product_movements(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Return movement count, warehouse count and net quantity per known product in the ledger."""
    return (
        _movement_totals(ledger, "product_id", "warehouse_id")
        .groupBy("product_id")
        .agg(
            F.sum("movement_count").alias("movement_count"),
            count("warehouse_id").alias("warehouse_count"),
            F.sum("net_quantity").alias("net_quantity"),
        )
        .join(products, "product_id")
        .select(
            "product_id", "sku", "movement_count", "warehouse_count", "net_quantity"
        )
    )


def look_up_skus(products: DataFrame, wanted: DataFrame) -> DataFrame:
    """Look up products by exact SKU. Each unmatched SKU gets a row with null product columns."""
    skus = wanted.select("sku").dropna().distinct()
    catalogue = products.select("sku", "product_id", "product_name", "unit_price")
    matched_df = lookup_join(
        catalogue, skus, "sku", "left_semi", spread_by="product_id"
    )
    unmatched_df = skus.join(matched_df.select("sku").distinct(), "sku", "left_anti")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _movement_totals(ledger: DataFrame, *group_cols: str) -> DataFrame:
    return ledger.groupBy(*group_cols).agg(
        count("*").alias("movement_count"),
        F.sum("quantity_change").alias("net_quantity"),
    )
