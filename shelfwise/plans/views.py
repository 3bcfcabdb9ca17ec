"""Expose the standard reports as Spark SQL views."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.baskets.affinity import basket_affinity
from shelfwise.customers.rfm import customer_rfm
from shelfwise.functions.codes import SALE
from shelfwise.functions.dates import DateLike, TimestampLike
from shelfwise.inventory.dead_stock import dead_stock_alerts
from shelfwise.inventory.pareto import abc_classification
from shelfwise.inventory.valuation import stock_valuation
from shelfwise.operators.movements import DAY_COLUMN
from shelfwise.returns.history import returned_orders_log
from shelfwise.returns.suppliers import supplier_performance
from shelfwise.sales.daily import daily_business_kpis, daily_sales_trends
from shelfwise.sales.monthly import monthly_sales_growth
from shelfwise.sales.profitability import product_profitability
from shelfwise.schema import LEDGER, TABLES, Table
from shelfwise.sources.database import LEDGER_BY_PRODUCT
from shelfwise.sources.table_set import SourceError, Tables
from shelfwise.sources.watchers import watch_folder

STANDARD_REPORTS: dict[str, Callable[[Tables, TimestampLike | None], DataFrame]] = {
    "stock_valuation": lambda t, as_of: stock_valuation(
        t.ledger_by_product, t.products, t.warehouses, as_of
    ),
    "customer_rfm": lambda t, as_of: customer_rfm(t.customers, t.orders, as_of),
    "supplier_performance": lambda t, _: supplier_performance(
        t.suppliers, t.products, t.ledger_by_product
    ),
    "returned_orders_log": lambda t, _: returned_orders_log(t.orders, t.ledger),
    "basket_affinity": lambda t, _: basket_affinity(t.order_items, t.products),
    "product_profitability": lambda t, _: product_profitability(
        t.ledger_by_product, t.products
    ),
    "daily_sales_trends": lambda t, _: daily_sales_trends(t.ledger),
    "daily_business_kpis": lambda t, _: daily_business_kpis(
        t.ledger_by_product, t.products
    ),
    "abc_classification": lambda t, _: abc_classification(
        t.ledger_by_product, t.products
    ),
    "monthly_sales_growth": lambda t, _: monthly_sales_growth(
        t.ledger_by_product, t.products
    ),
    "dead_stock_alerts": lambda t, as_of: dead_stock_alerts(
        t.ledger_by_product, t.products, t.warehouses, as_of
    ),
}

# Views can't take arguments, so the category report is exposed as a table-valued function.
_CATEGORY_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION category_performance(
    wanted_category STRING, start_date DATE, end_date DATE
)
RETURNS TABLE (product_name STRING, total_units_sold BIGINT, total_revenue DECIMAL(18, 2))
RETURN
    SELECT product_name, sum(units), CAST(sum(units * unit_price) AS DECIMAL(18, 2)) AS revenue
    FROM (
        SELECT product_id, sum(abs(CAST(quantity_change AS BIGINT))) AS units
        FROM inventory_ledger
        WHERE transaction_type = '{SALE}'
            AND transaction_date >= CAST(start_date AS TIMESTAMP_NTZ)
            AND transaction_date <= CAST(end_date AS TIMESTAMP_NTZ)
            AND {{within_days}}
        GROUP BY product_id
    )
    JOIN products USING (product_id)
    WHERE upper(rtrim(category)) = upper(rtrim(wanted_category))
    GROUP BY product_name
    ORDER BY revenue DESC
"""
# Filtering by day enables partition pruning on a stored ledger; see ``filter_by_date_range``.
_DATE_RANGE_PREDICATE = (
    f"({DAY_COLUMN} IS NULL OR {DAY_COLUMN} >= start_date AND {DAY_COLUMN} <= end_date)"
)


def register_views(
    spark: SparkSession, tables: Tables, as_of: TimestampLike | None = None
) -> None:
    """Create or replace temporary views for the reports and their source tables.

    Also defines the table-valued function ``category_performance(category, start_date, end_date)``.
    The views are not materialized. Without ``as_of``, they use the current time at each query.

    Views over a database reflect every write from this application; call this again to pick up
    writes from other applications. Views over plain files pick up new files after ``REFRESH TABLE``.
    """
    registry = _ViewRegistry(spark, tables, as_of)
    watch_folder(spark, tables.stored_in, registry.define)
    registry.define()


def get_sql_report_readers(
    spark: SparkSession, category: str, start: DateLike, end: DateLike
) -> dict[str, Callable[[], DataFrame]]:
    """Return callables that query the twelve registered reports through Spark SQL, keyed by name."""
    readers = {
        name: partial(spark.sql, f"SELECT * FROM {name}") for name in STANDARD_REPORTS
    }
    category_query = (
        "SELECT * FROM category_performance(?, CAST(? AS DATE), CAST(? AS DATE))"
    )
    return {
        **readers,
        "category_performance": partial(
            spark.sql, category_query, [category, start, end]
        ),
    }


class _ViewRegistry:
    """Registers views and tracks their table dependencies so only affected views are refreshed."""

    def __init__(
        self, spark: SparkSession, tables: Tables, as_of: TimestampLike | None
    ) -> None:
        self._spark = spark
        self._tables = tables
        self._as_of = as_of
        self._uses: set[tuple[str, str]] = set()

    def define(self, changed_tables: set[str] | None = None) -> None:
        """Register all views, or only those that depend on ``changed_tables``."""
        snapshot = self._tables.pinned()
        for table in TABLES:
            if changed_tables is None or table.name in changed_tables:
                # A missing table is an error only if a report needs it.
                with suppress(SourceError):
                    snapshot[table].createOrReplaceTempView(table.name)
        for name, report in STANDARD_REPORTS.items():
            if changed_tables is None or any(
                (name, table) in self._uses for table in changed_tables
            ):
                read_by_product = partial(self._use_by_product, name, snapshot)
                tracked_tables = Tables(
                    partial(self._use, name, snapshot), by_product=read_by_product
                )
                report(tracked_tables, self._as_of).createOrReplaceTempView(name)
        if changed_tables is None:
            date_predicate = (
                _DATE_RANGE_PREDICATE
                if DAY_COLUMN in snapshot[LEDGER].columns
                else "true"
            )
            self._spark.sql(_CATEGORY_FUNCTION_SQL.format(within_days=date_predicate))

    def _use(self, view_name: str, tables: Tables, table: Table) -> DataFrame:
        self._uses.add((view_name, table.name))
        return tables[table]

    def _use_by_product(self, view_name: str, tables: Tables) -> DataFrame:
        self._uses |= {(view_name, LEDGER.name), (view_name, LEDGER_BY_PRODUCT.name)}
        return tables.ledger_by_product
