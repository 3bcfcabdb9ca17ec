"""End-to-end pipeline: build a validated database from raw tables and publish standard reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.baskets.affinity import most_frequent
from shelfwise.customers.rfm import customers_by_spend
from shelfwise.functions.dates import DateLike, TimestampLike
from shelfwise.inventory.dead_stock import dead_stock_by_value
from shelfwise.inventory.pareto import class_a_products
from shelfwise.plans.setup import setup_database
from shelfwise.plans.views import STANDARD_REPORTS
from shelfwise.runtime.concurrency import map_concurrently
from shelfwise.runtime.sizing import bounded_tasks
from shelfwise.sales.categories import category_performance
from shelfwise.schema import TABLES
from shelfwise.sources.database import Database
from shelfwise.sources.stored import StoredTable, compute_input_label

# Derived reports read their source report's published output to avoid recomputing it.
DERIVED_REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "customers_by_spend": ("customer_rfm", customers_by_spend),
    "class_a_products": ("abc_classification", class_a_products),
    "top_basket_pairs": ("basket_affinity", most_frequent),
    "dead_stock_by_value": ("dead_stock_alerts", dead_stock_by_value),
}


def build_and_publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    as_of: TimestampLike,
    category: str,
    start: DateLike,
    end: DateLike,
) -> dict[str, StoredTable]:
    """Set up ``output_dir/database`` and publish its reports under ``output_dir/reports``."""
    database = Database(spark, f"{output_dir}/database")
    setup_database(source_dir, database)
    return publish_reports(
        database, f"{output_dir}/reports", as_of, category, start, end
    )


def publish_reports(
    database: Database,
    folder: str,
    as_of: TimestampLike,
    category: str,
    start: DateLike,
    end: DateLike,
) -> dict[str, StoredTable]:
    """Write the standard reports, one category report and the derived reports to separate tables."""
    tables = database.tables().pinned()
    reports = {
        name: partial(report, tables, as_of)
        for name, report in STANDARD_REPORTS.items()
    }
    reports["category_performance"] = partial(
        category_performance, tables.ledger, tables.products, category, start, end
    )
    return write_outputs(database, folder, reports, as_of, category, start, end)


def write_outputs(
    database: Database,
    folder: str,
    reports: Mapping[str, Callable[[], DataFrame]],
    *report_args: object,
) -> dict[str, StoredTable]:
    """Write the given reports and the reports derived from them.

    Each output is labelled with a fingerprint of the database state and report arguments.
    Outputs that already have this label are skipped, so a restart only writes unfinished ones.
    """
    spark = database.spark
    label = compute_input_label(
        *(database[table].latest().id for table in TABLES), *report_args
    )
    outputs = {
        name: StoredTable(spark, f"{folder}/{name}")
        for name in (*reports, *DERIVED_REPORTS)
    }

    def publish_report(name: str) -> None:
        if not outputs[name].has(label):
            outputs[name].replace(reports[name](), label)
        for derived_name, (source_name, transform) in DERIVED_REPORTS.items():
            if source_name == name and not outputs[derived_name].has(label):
                outputs[derived_name].replace(transform(outputs[name].read()), label)

    with bounded_tasks(*map(database.read, TABLES)):
        map_concurrently(spark, publish_report, reports)
    return outputs
