"""Entry points for multi-step jobs that run on a directory of tables and feeds.

Jobs that write take a ``target`` directory and resume from any existing state there. Without one,
they use scratch space that lasts for the lifetime of the application. Results are read back from
the written output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfwise import schema
from shelfwise.functions.dates import DateLike, TimestampLike
from shelfwise.operators.joins import union_all
from shelfwise.period import (
    AS_OF,
    FEATURED_CATEGORY,
    MONTH_END_CLOSE,
    YEAR_END,
    YEAR_START,
)
from shelfwise.plans import (
    extracts,
    inserts,
    merges,
    month_end,
    price_history,
    publish,
    refresh,
    setup,
    views,
)
from shelfwise.quality.screening import UNKNOWN_PARENT
from shelfwise.runtime.scratch import resolve_output_folder
from shelfwise.sources.database import Database
from shelfwise.sources.feeds import split_by_arrival_time
from shelfwise.sources.profiles import table_profile
from shelfwise.sources.stored import StoredTable
from shelfwise.sources.table_set import Tables
from shelfwise.sources.tables import load_tables, open_raw_tables, open_tables

_LINE_OUTCOMES = {
    f"{UNKNOWN_PARENT}:order_id": "UNKNOWN_ORDER",
    f"{UNKNOWN_PARENT}:product_id": "UNKNOWN_PRODUCT",
}


def setup_database(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a validated database with its storage layout, and count stored and rejected rows."""
    database = Database(spark, resolve_output_folder(spark, target))
    setup.setup_database(data_dir, database)
    return setup.setup_summary(open_raw_tables(spark, data_dir), database)


def store_tables(
    spark: SparkSession, data_dir: str, target: str | None = None, times: int = 2
) -> DataFrame:
    """Write the tables without validation, repeating to show that writes overwrite, and profile them."""
    database = Database(spark, resolve_output_folder(spark, target))
    raw = load_tables(spark, data_dir, clean=False)
    for _ in range(times):
        setup.store_tables(raw, database)
    return union_all(
        table_profile(database.read(table), table) for table in schema.TABLES
    )


def build_and_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: TimestampLike = AS_OF,
    category: str = FEATURED_CATEGORY,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Build the database, publish all sixteen standard outputs from it, and count their rows."""
    output_dir = resolve_output_folder(spark, target)
    outputs = publish.build_and_publish(
        spark, data_dir, output_dir, as_of, category, start, end
    )
    return union_all(
        output.read().agg(lit(name).alias("output_name"), count("*").alias("row_count"))
        for name, output in outputs.items()
    )


def apply_feeds_and_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: TimestampLike = MONTH_END_CLOSE,
    category: str = FEATURED_CATEGORY,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Apply all feeds, publish every output, and return control totals per table and output."""
    output_dir = resolve_output_folder(spark, target)
    datasets = month_end.close_month(
        spark, data_dir, output_dir, as_of, category, start, end
    )
    return month_end.control_totals(datasets)


def register_views(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Register the reports in Spark SQL and query each for its column and row counts."""
    views.register_views(spark, open_tables(spark, data_dir), as_of)
    readers = views.get_sql_report_readers(
        spark, FEATURED_CATEGORY, YEAR_START, YEAR_END
    )
    reports = {name: read() for name, read in readers.items()}
    return union_all(
        df.agg(
            lit(name).alias("report_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, df in reports.items()
    )


def category_report_batch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Write a ranked sales extract for every category, each in its own directory."""
    tables = open_tables(spark, data_dir)
    output_dir = f"{resolve_output_folder(spark, target)}/extracts"
    output = extracts.write_category_extracts(
        tables.ledger, tables.products, start, end, output_dir
    )
    return output.read()


def append_ledger_feed(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Append incoming stock movements to the ledger and return each feed record's outcome."""
    raw = open_raw_tables(spark, data_dir)
    database = _ensure_database_table(schema.LEDGER, raw, target)
    for batch in split_by_arrival_time(raw[schema.LEDGER_FEED], batches):
        inserts.append_movements(database, batch, raw)
    outcomes = inserts.delivery_outcomes(database[schema.LEDGER])
    return outcomes.select("feed_id", "ledger_id", "quantity_change", "outcome")


def append_order_item_feed(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 1
) -> DataFrame:
    """Append incoming order lines and return each feed record's outcome."""
    raw = open_raw_tables(spark, data_dir)
    database = _ensure_database_table(schema.ORDER_ITEMS, raw, target)
    for batch in split_by_arrival_time(raw[schema.ORDER_ITEM_FEED], batches):
        inserts.append_order_lines(database, batch, raw, raw[schema.ORDER_FEED])
    outcomes = inserts.delivery_outcomes(database[schema.ORDER_ITEMS], _LINE_OUTCOMES)
    return outcomes.select(
        "feed_id", "order_item_id", "order_id", "quantity", "outcome"
    )


def merge_order_feed(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the latest order versions and return all orders with their merge outcomes."""
    raw = open_raw_tables(spark, data_dir)
    database = _ensure_database_table(schema.ORDERS, raw.with_clean_codes(), target)
    for batch in split_by_arrival_time(raw[schema.ORDER_FEED], batches):
        merges.merge_orders(database, batch, raw)
    return merges.read_with_origin(database, schema.ORDERS)


def upsert_product_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the price lists and return all products with their merge outcomes."""
    raw = open_raw_tables(spark, data_dir)
    database = _ensure_database_table(schema.PRODUCTS, raw, target)
    merges.upsert_products(database, raw[schema.PRODUCT_FEED], raw)
    return merges.read_with_origin(database, schema.PRODUCTS)


def price_history_valuation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each product's price and cost history, and value its sales and stock per period."""
    tables = open_tables(spark, data_dir)
    history = StoredTable(
        spark, f"{resolve_output_folder(spark, target)}/price_history"
    )
    history.replace(price_history.price_history(tables, tables[schema.PRODUCT_FEED]))
    new_movements = refresh.select_new_rows(
        tables.ledger, tables[schema.LEDGER_FEED], schema.LEDGER
    )
    ledger = tables.ledger.select(*new_movements.columns).union(new_movements)
    return price_history.value_at_historical_prices(history.read(), ledger)


def refresh_daily_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the stored daily dashboard from the ledger feed without re-aggregating history."""
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    change_log = StoredTable(spark, f"{output_dir}/new_movements", schema.LEDGER.struct)
    refresh.append_new_rows(
        change_log, tables.ledger, tables[schema.LEDGER_FEED], schema.LEDGER
    )
    dashboard = refresh.DailyDashboard(spark, f"{output_dir}/daily_kpis")
    dashboard.refresh(tables.ledger, change_log, tables.products)
    return dashboard.read()


def refresh_basket_affinity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the stored pair counts from the order line feed, processing only affected orders."""
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    change_log = StoredTable(
        spark, f"{output_dir}/new_order_lines", schema.ORDER_ITEMS.struct
    )
    feed = tables[schema.ORDER_ITEM_FEED]
    refresh.append_new_rows(change_log, tables.order_items, feed, schema.ORDER_ITEMS)
    pair_counts = refresh.PairCounts(spark, f"{output_dir}/pair_counts")
    pair_counts.refresh(tables.order_items, change_log, tables.products)
    return pair_counts.read()


def _ensure_database_table(
    table: schema.Table, source: Tables, target: str | None
) -> Database:
    """Return the database at ``target``, copying ``table`` from ``source`` if it is missing."""
    spark = source[table].sparkSession
    database = Database(spark, resolve_output_folder(spark, target))
    if not database[table].exists():
        database.replace(table, source[table])
    return database
