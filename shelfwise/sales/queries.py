"""Entry points that run the sales reports on the tables in a data directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.dates import DateLike
from shelfwise.period import (
    FEATURED_CATEGORY,
    FORECAST_START,
    HISTORY_START,
    YEAR_END,
    YEAR_START,
)
from shelfwise.sales import categories, daily, forecast, monthly, pricing, profitability
from shelfwise.sources.tables import open_tables

_AFTER_FIRST_WEEK = HISTORY_START + timedelta(days=daily.DAYS_PER_WEEK)


def daily_business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, profit, margin, trend and return rate for the executive dashboard."""
    tables = open_tables(spark, data_dir)
    return daily.daily_business_kpis(tables.ledger, tables.products)


def daily_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily units sold with their moving average to highlight unusual days."""
    return daily.daily_sales_trends(open_tables(spark, data_dir).ledger)


def warehouse_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Compute daily KPIs per warehouse, including days with no activity."""
    tables = open_tables(spark, data_dir)
    return daily.warehouse_daily_kpis(
        tables.ledger, tables.products, tables.warehouses, start, end
    )


def product_sales_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = _AFTER_FIRST_WEEK,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Detect spikes and drops in each product's daily sales relative to the prior week."""
    return daily.product_sales_anomalies(
        open_tables(spark, data_dir).ledger, start, end
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and growth for long-term trend analysis."""
    tables = open_tables(spark, data_dir)
    return monthly.monthly_sales_growth(tables.ledger, tables.products)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    tables = open_tables(spark, data_dir)
    return monthly.category_monthly_growth(tables.ledger, tables.products)


def category_performance(
    spark: SparkSession,
    data_dir: str,
    category: str | None = FEATURED_CATEGORY,
    start: DateLike | None = YEAR_START,
    end: DateLike | None = YEAR_END,
) -> DataFrame:
    """Compute units and revenue per product for a category and date range."""
    tables = open_tables(spark, data_dir)
    return categories.category_performance(
        tables.ledger, tables.products, category, start, end
    )


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute list-price profit and margin per product for pricing and assortment decisions."""
    tables = open_tables(spark, data_dir)
    return profitability.product_profitability(tables.ledger, tables.products)


def brand_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up profit by category and brand, with subtotals and a grand total."""
    tables = open_tables(spark, data_dir)
    return profitability.brand_profit_rollup(
        tables.ledger, tables.products, tables.brands
    )


def realized_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's realized margin after discounts."""
    tables = open_tables(spark, data_dir)
    return profitability.realized_margin(
        tables.order_items, tables.orders, tables.products
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    tables = open_tables(spark, data_dir)
    return pricing.price_elasticity(tables.order_items, tables.orders, tables.products)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: DateLike = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily units per category for supply planning."""
    tables = open_tables(spark, data_dir)
    return forecast.forecast_category_demand(tables.ledger, tables.products, start)
