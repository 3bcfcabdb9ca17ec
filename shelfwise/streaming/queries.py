"""Run the streaming jobs on a folder's tables until all available data is processed.

Each job takes its own ``target`` folder and resumes from any state stored there. Without one it
writes to scratch space that lasts for the lifetime of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.dates import TimestampLike
from shelfwise.period import AS_OF
from shelfwise.runtime.scratch import resolve_output_folder
from shelfwise.schema import LEDGER, LEDGER_FEED, ORDER_FEED, ORDERS, Table
from shelfwise.sources.table_set import normalise_codes
from shelfwise.sources.tables import open_tables
from shelfwise.streaming.customers import CustomerTotals
from shelfwise.streaming.ingest import LedgerIngest
from shelfwise.streaming.inputs import replay_as_stream
from shelfwise.streaming.job import StreamingJob
from shelfwise.streaming.returns import ReturnedOrdersLog
from shelfwise.streaming.sales import DailyKpis
from shelfwise.streaming.stock import DeadStockAlerts, StockBalances

BATCHES = 3


def stream_ledger_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest and deduplicate the ledger feed, and report daily volume and late arrivals."""
    job = LedgerIngest(spark, resolve_output_folder(spark, target))
    feed = replay_as_stream(spark, data_dir, LEDGER_FEED, job.folder, batches)
    job.start(feed, open_tables(spark, data_dir)).awaitTermination()
    return job.read()


def stream_stock_balances(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the stock on hand and its value for every warehouse and product."""
    job = StockBalances(spark, resolve_output_folder(spark, target))
    tables = open_tables(spark, data_dir)
    ledger = _replay_normalised_stream(job, data_dir, LEDGER, batches)
    job.start(ledger, tables.products, tables.warehouses).awaitTermination()
    return job.read()


def stream_dead_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Maintain dead stock alerts, clearing them when a product sells again or is out of stock."""
    job = DeadStockAlerts(spark, resolve_output_folder(spark, target))
    tables = open_tables(spark, data_dir)
    ledger = _replay_normalised_stream(job, data_dir, LEDGER, batches)
    job.start(ledger, tables.products, tables.warehouses, as_of).awaitTermination()
    return job.read(as_of)


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the executive dashboard, updating earlier days for late-arriving movements."""
    job = DailyKpis(spark, resolve_output_folder(spark, target))
    ledger = _replay_normalised_stream(job, data_dir, LEDGER, batches)
    job.start(ledger, open_tables(spark, data_dir).products).awaitTermination()
    return job.read()


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each customer's totals as new orders, cancellations and corrections arrive."""
    job = CustomerTotals(spark, resolve_output_folder(spark, target))
    tables = open_tables(spark, data_dir)
    feed = replay_as_stream(spark, data_dir, ORDER_FEED, job.folder, batches)
    job.start(feed, tables.orders, tables.customers).awaitTermination()
    return job.read()


def stream_returned_orders_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the stock movement log for returned orders from the order and ledger streams."""
    job = ReturnedOrdersLog(spark, resolve_output_folder(spark, target))
    orders, ledger = (
        _replay_normalised_stream(job, data_dir, table, batches)
        for table in (ORDERS, LEDGER)
    )
    job.start(orders, ledger).awaitTermination()
    return job.read()


def _replay_normalised_stream(
    job: StreamingJob, data_dir: str, table: Table, batches: int
) -> DataFrame:
    return normalise_codes(
        replay_as_stream(job.spark, data_dir, table, job.folder, batches), table
    )
