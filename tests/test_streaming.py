"""Tests for streaming failure recovery and handling of late-arriving rows."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.schema import (
    CUSTOMERS,
    LEDGER,
    LEDGER_FEED,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
    WAREHOUSES,
)
from shelfwise.sources.stored import StoredTable
from shelfwise.sources.table_set import SourceError
from shelfwise.sources.tables import open_tables
from shelfwise.streaming import queries
from shelfwise.streaming.customers import CustomerTotals
from shelfwise.streaming.ingest import LedgerIngest
from shelfwise.streaming.inputs import file_stream, replay_as_stream
from shelfwise.streaming.returns import ReturnedOrdersLog
from shelfwise.streaming.stock import STATE_SETTINGS, DeadStockAlerts
from tests.support import (
    arrow_table,
    assert_matches_reference_sql,
    assert_rows,
    interrupted_at,
    write_tables,
)


class Inbox:
    """A landing directory for one table, read as a file stream."""

    def __init__(self, spark, folder, table):
        self._folder = folder / table.name
        self._table = table
        self._folder.mkdir()
        self.stream = file_stream(spark, self._folder, table)

    def deliver(self, rows):
        """Write rows to a hidden file, then rename it so the stream never reads a partial file."""
        file_index = len(list(self._folder.iterdir()))
        staging_path = self._folder / ".incoming"
        pq.write_table(arrow_table(self._table, rows), staging_path)
        staging_path.rename(self._folder / f"{file_index}.parquet")


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_ledger_ingest", "/deliveries"),
        ("stream_stock_balances", "/balances"),
        ("stream_dead_stock_alerts", "/holdings"),
        ("stream_daily_kpis", "/daily_kpis"),
        ("stream_customer_totals", "/customer_totals"),
        ("stream_returned_orders_log", "/returns_log"),
    ],
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    job = getattr(queries, name)
    for write_number, committed in ((2, False), (1, True)):
        with (
            interrupted_at(monkeypatch, table, write_number, committed=committed),
            pytest.raises(StreamingQueryException, match="Interrupted"),
        ):
            job(spark, awkward_dir, tmp_path)
    assert_matches_reference_sql(job(spark, awkward_dir, tmp_path), name, awkward_dir)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == queries.BATCHES
    assert not any(spark.conf.get(setting, None) for setting in STATE_SETTINGS)


def test_multi_file_table_is_streamed_without_copying(spark, make, tmp_path):
    ledger_df = make(LEDGER, [{"ledger_id": ledger_id} for ledger_id in range(60)])
    ledger_df.repartition(6).write.parquet(str(tmp_path / f"{LEDGER.name}.parquet"))
    assert replay_as_stream(
        spark, tmp_path, LEDGER, tmp_path / "job", batches=3
    ).isStreaming
    assert not list((tmp_path / "job").rglob("*.parquet"))


@pytest.mark.parametrize(
    ("name", "growing"),
    [
        ("stream_ledger_ingest", [LEDGER_FEED]),
        ("stream_stock_balances", [LEDGER]),
        ("stream_dead_stock_alerts", [LEDGER]),
        ("stream_daily_kpis", [LEDGER]),
        ("stream_customer_totals", [ORDER_FEED]),
        ("stream_returned_orders_log", [ORDERS, LEDGER]),
    ],
)
def test_resumed_stream_reads_new_files(
    spark, awkward_dir, tmp_path, monkeypatch, name, growing
):
    # Lower the threshold so that even these few batches trigger compaction.
    monkeypatch.setattr(StoredTable, "MAX_CHANGES", 1)
    live_dir, snapshot_dir = (
        shutil.copytree(awkward_dir, tmp_path / subdir)
        for subdir in ("live data", "so_far")
    )
    rows_by_file = {}
    for table in growing:
        file = f"{table.name}.parquet"
        rows_by_file[file] = pq.read_table(live_dir / file)
        (live_dir / file).unlink()
        (live_dir / file).mkdir()
    for chunk_indices in ([0], [1], [2, 3, 4]):
        for file, rows in rows_by_file.items():
            chunk_size = len(rows) // 5
            for i in chunk_indices:
                pq.write_table(
                    rows.slice(i * chunk_size, chunk_size),
                    live_dir / file / f"{i}.parquet",
                )
            pq.write_table(
                rows[: (chunk_indices[-1] + 1) * chunk_size], snapshot_dir / file
            )
        result_df = getattr(queries, name)(
            spark, str(live_dir), str(tmp_path / "job"), batches=2
        )
        assert_matches_reference_sql(result_df, name, str(snapshot_dir))


def test_replay_rejects_modified_source_file(spark, tmp_path):
    folder = write_tables(tmp_path / "data", {LEDGER: "ledger_id\n1"})
    replay_as_stream(spark, folder, LEDGER, tmp_path / "job", batches=3)
    write_tables(tmp_path / "data", {LEDGER: "ledger_id\n1\n2"})
    with pytest.raises(SourceError, match="has changed"):
        replay_as_stream(spark, folder, LEDGER, tmp_path / "job", batches=3)


def test_late_duplicates_are_dropped_regardless_of_arrival_date(
    spark, empty_dir, tmp_path
):
    inbox = Inbox(spark, tmp_path, LEDGER_FEED)
    job = LedgerIngest(spark, tmp_path / "job")
    initial_rows = "feed_id,received_at,ledger_id\n1,0001-01-02,10\n2,2024-01-01,"
    for rows in (initial_rows, f"{initial_rows}\n3,2024-01-01,10"):
        inbox.deliver(rows)
        job.start(inbox.stream, open_tables(spark, empty_dir)).awaitTermination()
    assert_rows(
        job.read(),
        "received_date,landed_count,quarantined_count\n0001-01-02,1,0\n2024-01-01,1,1",
    )


def test_dead_stock_alerts_clear_on_sale_or_zero_stock(spark, make, tmp_path):
    inbox = Inbox(spark, tmp_path, LEDGER)
    job = DeadStockAlerts(spark, tmp_path / "job", interval="0 seconds")
    products_df = make(PRODUCTS, "product_id,product_name\n1,Pen\n2,Ink\n3,Pad")
    header = "warehouse_id,product_id,quantity_change,transaction_type,transaction_date"
    query = job.start(
        inbox.stream, products_df, make(WAREHOUSES, "warehouse_id\n1"), "2023-12-31"
    )
    try:
        inbox.deliver(f"{header}\n1,1,5,RESTOCK,\n1,2,5,RESTOCK,\n1,3,5,RESTOCK,")
        query.processAllAvailable()
        assert_rows(job.read("2023-12-31"), "product_name\nPen\nInk\nPad")
        inbox.deliver(f"{header}\n1,1,-1,SALE,2023-12-01\n1,2,-5,DAMAGE,2023-12-01")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.table.read(), "product_name,is_alert\nPen,false\nInk,false\nPad,true"
    )
    assert_rows(job.read("2024-06-01"), "product_name\nPen\nPad")


def test_corrected_order_is_retracted_from_previous_customer(spark, make, tmp_path):
    inbox = Inbox(spark, tmp_path, ORDER_FEED)
    job = CustomerTotals(spark, tmp_path / "job")
    orders_df = make(ORDERS, "order_id,customer_id,total_amount,status\n1,1,10,SHIPPED")
    customers_df = make(CUSTOMERS, "customer_id\n1\n2\n3")
    header = "feed_id,changed_at,order_id,customer_id,total_amount,status"
    for change_row in ("1,2024-01-05,1,2,20,shipped", "2,2024-01-04,1,3,30,shipped"):
        inbox.deliver(f"{header}\n{change_row}")
        job.start(inbox.stream, orders_df, customers_df).awaitTermination()
        assert_rows(job.read(), "customer_id,frequency_orders,monetary_total\n2,1,20")


def test_cancelling_latest_orders_reverts_last_order_date(spark, make, tmp_path):
    inbox = Inbox(spark, tmp_path, ORDER_FEED)
    job = CustomerTotals(spark, tmp_path / "job")
    header = "order_id,customer_id,order_date,total_amount,status"
    initial_rows = "1,1,2023-01-01,,NEW\n2,1,2023-02-01,5,NEW\n3,1,2023-02-01,7,NEW"
    orders_df = make(ORDERS, f"{header}\n{initial_rows}")
    for cancelled_id, expected in ((2, "2,7,2023-02-01"), (3, "1,,2023-01-01")):
        inbox.deliver(
            f"feed_id,{header}\n{cancelled_id},{cancelled_id},1,2023-02-01,5,cancelled"
        )
        job.start(
            inbox.stream, orders_df, make(CUSTOMERS, "customer_id\n1")
        ).awaitTermination()
        assert_rows(
            job.read(), f"frequency_orders,monetary_total,last_order_date\n{expected}"
        )


def test_return_is_logged_whichever_join_side_arrives_first(spark, tmp_path):
    orders_inbox = Inbox(spark, tmp_path, ORDERS)
    ledger_inbox = Inbox(spark, tmp_path, LEDGER)
    job = ReturnedOrdersLog(spark, tmp_path / "job")
    for order_id, reference_id in ((1, 2), (2, 1)):
        orders_inbox.deliver(f"order_id,status\n{order_id},RETURNED")
        ledger_inbox.deliver(f"ledger_id,reference_id\n{reference_id}0,{reference_id}")
        job.start(orders_inbox.stream, ledger_inbox.stream).awaitTermination()
    assert_rows(job.read(), "ledger_id,order_id\n10,1\n20,2")
