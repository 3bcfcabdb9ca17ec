"""Entry points that run the returns and supplier reports on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.dates import TimestampLike
from shelfwise.period import LAST_QUARTER_START
from shelfwise.returns import history, prediction, suppliers
from shelfwise.sources.tables import open_tables


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold and returned per supplier, for negotiating terms."""
    tables = open_tables(spark, data_dir)
    return suppliers.supplier_performance(
        tables.suppliers, tables.products, tables.ledger
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's profit net of returns, and its returns versus category baselines."""
    tables = open_tables(spark, data_dir)
    return suppliers.supplier_scorecard(
        tables.suppliers, tables.products, tables.ledger
    )


def returned_orders_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stock movements of returned orders, for customer service."""
    tables = open_tables(spark, data_dir)
    return history.returned_orders_log(tables.orders, tables.ledger)


def return_lag_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from order to return per category."""
    tables = open_tables(spark, data_dir)
    return history.return_lag_by_category(tables.ledger, tables.orders, tables.products)


def predict_order_returns(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = LAST_QUARTER_START
) -> DataFrame:
    """Predict the return probability of orders placed at or after ``cutoff``."""
    tables = open_tables(spark, data_dir)
    return prediction.predict_order_returns(
        tables.orders, tables.order_items, tables.products, tables.warehouses, cutoff
    )
