"""Entry points that run integrity checks and reconciliations on a directory of tables and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.quality import checks, reconciliation
from shelfwise.schema import (
    LEDGER,
    LEDGER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    PRODUCT_FEED,
)
from shelfwise.sources.tables import open_raw_tables, open_tables


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate primary keys, including any that pending inserts would introduce."""
    raw_tables = open_raw_tables(spark, data_dir)
    pending_inserts = {
        ORDER_ITEMS: raw_tables[ORDER_ITEM_FEED],
        LEDGER: raw_tables[LEDGER_FEED],
    }
    return checks.check_primary_keys(raw_tables, pending_inserts)


def check_unique_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs shared by multiple products."""
    return checks.check_unique_sku(open_raw_tables(spark, data_dir).products)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key references with no parent row."""
    return checks.check_foreign_keys(open_raw_tables(spark, data_dir))


def check_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a negative price or cost."""
    return checks.check_product_prices(open_raw_tables(spark, data_dir).products)


def check_item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a quantity of zero or less."""
    return checks.check_item_quantities(open_raw_tables(spark, data_dir).order_items)


def check_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table and product feed values that are too long or too large for their column."""
    raw_tables = open_raw_tables(spark, data_dir)
    return checks.check_column_bounds(raw_tables, raw_tables[PRODUCT_FEED])


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total differs from the sum of their lines."""
    tables = open_tables(spark, data_dir)
    return reconciliation.reconcile_order_totals(tables.orders, tables.order_items)


def reconcile_orders_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between ordered quantities and the ledger's sales and returns."""
    tables = open_tables(spark, data_dir)
    return reconciliation.reconcile_orders_with_ledger(
        tables.orders, tables.order_items, tables.ledger
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock movements posted more often than their order lines account for."""
    tables = open_tables(spark, data_dir)
    return reconciliation.duplicate_postings(tables.ledger, tables.order_items)
