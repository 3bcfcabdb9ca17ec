"""Inventory report entry points that load their tables from a data directory."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.dates import DateLike, TimestampLike
from shelfwise.inventory import (
    aging,
    clearance,
    dead_stock,
    losses,
    markdowns,
    pareto,
    replenishment,
    stockouts,
    transfers,
    valuation,
    variability,
)
from shelfwise.period import AS_OF, HISTORY_START, YEAR_END, YEAR_START
from shelfwise.sales.pricing import price_elasticity
from shelfwise.schema import MARKDOWN_HISTORY
from shelfwise.sources.table_set import SourceError
from shelfwise.sources.tables import open_tables


def stock_valuation(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return point-in-time stock on hand and its cost per location and product, for audits."""
    return valuation.stock_valuation(*_load_stock_tables(spark, data_dir), as_of)


def month_end_stock_valuation(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return month-end stock per warehouse, for the balance sheet."""
    return valuation.month_end_stock_valuation(
        *_load_stock_tables(spark, data_dir), start, end
    )


def inventory_turnover(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return the inventory turnover ratio per warehouse and category."""
    return valuation.inventory_turnover(
        *_load_stock_tables(spark, data_dir), start, end
    )


def stock_aging(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Group stock on hand into age buckets on a FIFO basis."""
    return aging.stock_aging(*_load_stock_tables(spark, data_dir), as_of)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every interval in which a product was out of stock at a warehouse."""
    return stockouts.stockout_episodes(open_tables(spark, data_dir).ledger)


def lost_sales(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Estimate revenue lost to stockouts per warehouse and product."""
    return losses.lost_sales(*_load_stock_tables(spark, data_dir), start, end)


def shrinkage_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock written off as damaged or missing, per warehouse and month."""
    return losses.shrinkage_by_warehouse(*_load_stock_tables(spark, data_dir))


def unbalanced_transfers(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Classify warehouse transfers as matched, in transit, lost, unexpected or unverifiable."""
    tables = open_tables(spark, data_dir)
    return transfers.unbalanced_transfers(tables.ledger, tables.products, as_of)


def reorder_alerts(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return positions whose stock won't cover demand during the supplier's lead time."""
    tables = open_tables(spark, data_dir)
    return replenishment.reorder_alerts(
        tables.ledger, tables.products, tables.warehouses, tables.suppliers, as_of
    )


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue, to set supply priorities."""
    tables = open_tables(spark, data_dir)
    return pareto.abc_classification(tables.ledger, tables.products)


def class_a_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best sellers that account for the first 80% of cumulative revenue."""
    return pareto.class_a_products(abc_classification(spark, data_dir))


def abc_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes within each warehouse, to set local supply priorities."""
    return pareto.abc_by_warehouse(*_load_stock_tables(spark, data_dir))


def xyz_classification(
    spark: SparkSession, data_dir: str, end: DateLike = YEAR_END
) -> DataFrame:
    """Classify products as X, Y or Z by demand variability, to size safety stock."""
    tables = open_tables(spark, data_dir)
    return variability.xyz_classification(tables.ledger, tables.products, end)


def dead_stock_alerts(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return stock with no sales at its location for 90 days, and the capital it ties up."""
    return dead_stock.dead_stock_alerts(*_load_stock_tables(spark, data_dir), as_of)


def dead_stock_by_value(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Sort dead stock by descending tied-up capital, to prioritize clearance."""
    return dead_stock.dead_stock_by_value(dead_stock_alerts(spark, data_dir, as_of))


def dead_stock_by_abc_class(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Summarize dead stock by location and ABC class, to decide what to transfer or clear."""
    return dead_stock.dead_stock_by_abc_class(
        dead_stock_alerts(spark, data_dir, as_of), abc_classification(spark, data_dir)
    )


def dead_stock_transfers(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Recommend transferring each dead stock position to the warehouse where it still sells best."""
    return dead_stock.dead_stock_transfers(*_load_stock_tables(spark, data_dir), as_of)


def clearance_markdown_plan(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return the markdown that maximizes expected cash recovery for each dead stock position."""
    tables = open_tables(spark, data_dir)
    elasticities = price_elasticity(tables.order_items, tables.orders, tables.products)
    response = None
    # The markdown history table is missing if the retailer has never run a markdown.
    with suppress(SourceError):
        response = markdowns.fit_markdown_response(
            tables[MARKDOWN_HISTORY], tables.products, as_of
        )
    return clearance.clearance_markdown_plan(
        tables.ledger,
        tables.products,
        tables.warehouses,
        elasticities,
        as_of,
        response=response,
    )


def _load_stock_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = open_tables(spark, data_dir)
    return tables.ledger, tables.products, tables.warehouses
