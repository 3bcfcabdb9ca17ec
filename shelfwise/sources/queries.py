"""Entry points for loading, exporting and clustering the tables in a data directory.

Jobs that write take a ``target`` directory, defaulting to scratch space that lasts for the
application's lifetime. Each returns a report computed by reading its output back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.functions.dates import DateLike
from shelfwise.operators import ranking
from shelfwise.operators.joins import union_all
from shelfwise.period import LAST_QUARTER_START, YEAR_END
from shelfwise.runtime.concurrency import map_concurrently
from shelfwise.runtime.scratch import materialize, resolve_output_folder
from shelfwise.runtime.sizing import bounded_tasks
from shelfwise.schema import LEDGER, ORDERS, PRODUCT_FEED, PRODUCTS, TABLES, Table
from shelfwise.sources import database, lookups, profiles, tables, text_files
from shelfwise.sources.database import Database, Layout
from shelfwise.sources.feeds import deduplicate_deliveries
from shelfwise.sources.tables import read_table


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight tables and profile each column: type, rows, nulls and unnormalized codes."""
    raw_tables = tables.load_tables(spark, data_dir, clean=False)
    return union_all(
        profiles.column_profile(raw_tables[table], table) for table in TABLES
    )


def reload_text_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the tables as gzipped CSV, re-import them and reconcile them against the source."""
    output_dir = resolve_output_folder(spark, target)
    import_db = Database(spark, f"{output_dir}/imported")
    export_dir = f"{output_dir}/export-{uuid.uuid4().hex[:8]}"
    source_dfs = {table: read_table(spark, data_dir, table) for table in TABLES}

    def round_trip(table: Table) -> DataFrame:
        source_df = source_dfs[table]
        csv_dir = f"{export_dir}/{table.name}"
        text_files.export_csv(source_df, csv_dir, compressed=True)
        text_files.import_csv(csv_dir, table, import_db[table])
        return profiles.copy_profile(import_db.read(table), source_df, table)

    with bounded_tasks(*source_dfs.values()):
        return materialize(union_all(map_concurrently(spark, round_trip, TABLES)))


def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ledger rows sequential IDs from 1 in chronological order, like an identity column."""
    order_cols = ["transaction_date", "ledger_id"]
    movements = read_table(spark, data_dir, LEDGER).select(
        "ledger_id", "transaction_date"
    )
    return ranking.assign_identity(movements, "new_id", order_cols)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product feed record's ``is_active`` value and whether it was defaulted."""
    product_feed = tables.apply_defaults(
        read_table(spark, data_dir, PRODUCT_FEED), PRODUCT_FEED
    )
    is_defaulted = col("is_active_sent").eqNullSafe(False).alias("defaulted")
    return deduplicate_deliveries(
        product_feed.select("feed_id", "sku", "is_active", is_defaulted)
    )


def layout_orders_by_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write orders clustered by customer, then summarize each customer from the stored table."""
    orders = read_table(spark, data_dir, ORDERS)
    return lookups.customer_histories(
        _store_and_read_layout(orders, database.ORDERS_BY_CUSTOMER, target)
    )


def layout_ledger_by_date(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: DateLike = LAST_QUARTER_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Write the ledger clustered by date, then aggregate a date range from the stored table."""
    ledger = tables.open_tables(spark, data_dir).ledger
    return lookups.daily_movements(
        _store_and_read_layout(ledger, database.LEDGER_BY_DATE, target), start, end
    )


def layout_ledger_by_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the ledger clustered by product, then summarize each product from the stored table."""
    stored_ledger = _store_and_read_layout(
        read_table(spark, data_dir, LEDGER), database.LEDGER_BY_PRODUCT, target
    )
    return lookups.product_movements(
        stored_ledger, read_table(spark, data_dir, PRODUCTS)
    )


def layout_products_by_sku(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write products clustered by SKU, then look up the product feed's SKUs in the stored table."""
    stored_products = _store_and_read_layout(
        read_table(spark, data_dir, PRODUCTS), database.PRODUCTS_BY_SKU, target
    )
    return lookups.look_up_skus(
        stored_products, read_table(spark, data_dir, PRODUCT_FEED)
    )


def _store_and_read_layout(
    df: DataFrame, layout: Layout, target: str | None
) -> DataFrame:
    db = Database(df.sparkSession, resolve_output_folder(df.sparkSession, target))
    db.arrange(layout, df)
    return db.read(layout)
