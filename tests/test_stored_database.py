"""Test reports, views and the month-end close as the stored database is updated."""

from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from shelfwise import schema
from shelfwise.cli import main
from shelfwise.operators import groups
from shelfwise.plans import inserts, merges, queries
from shelfwise.plans.publish import DERIVED_REPORTS
from shelfwise.plans.setup import store_tables, violation_counts
from shelfwise.plans.views import STANDARD_REPORTS, register_views
from shelfwise.runtime.scratch import get_shared_folder
from shelfwise.sources.database import Database
from shelfwise.sources.lookups import daily_movements
from shelfwise.sources.tables import open_tables
from shelfwise.sql_twins import get_reference_sql
from tests.support import (
    Interrupted,
    assert_matches_reference_sql,
    assert_rows,
    assert_same_rows,
    connect_duckdb,
    interrupted_at,
    operator_row_counts,
    collect_tuples,
    write_tables,
)

MOVEMENTS_HEADER = (
    "ledger_id,product_id,quantity_change,transaction_type,transaction_date"
)


@pytest.fixture
def database(spark, tmp_path):
    raw_tables = {
        schema.CUSTOMERS: "customer_id\n1",
        schema.PRODUCTS: "product_id,unit_price\n"
        + "\n".join(f"{n},2" for n in range(30)),
        schema.ORDERS: "order_id,customer_id,total_amount,status\n1,1,10,SHIPPED",
        schema.ORDER_ITEMS: "order_item_id,order_id,product_id\n1,1,1\n2,1,2",
        schema.LEDGER: f"{MOVEMENTS_HEADER}\n1,1,-3,SALE,2023-05-01 09:00",
    }
    db = Database(spark, tmp_path / "db")
    store_tables(open_tables(spark, write_tables(tmp_path / "raw", raw_tables)), db)
    return db


def test_views_reflect_append_merge_and_replace(spark, make, database):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    register_views(spark, database.tables())
    assert set(scratch_dir.iterdir()) == paths_before

    writer = Database(spark, database.folder)
    feed_header = "feed_id,received_at"
    sale_df = make(
        schema.LEDGER_FEED,
        f"{feed_header},{MOVEMENTS_HEADER}\n1,2024-01-01,2,1,-1,sale,2023-05-02",
    )
    inserts.append_movements(writer, sale_df, writer.tables())
    assert_rows(spark.table("inventory_ledger"), "ledger_id\n1\n2")
    assert_rows(spark.table("daily_business_kpis"), "revenue\n6\n2")

    correction_csv = f"{feed_header},order_id,customer_id,total_amount,status\n1,2024-01-01,1,1,25,shipped"
    merges.merge_orders(
        writer, make(schema.ORDER_FEED, correction_csv), writer.tables()
    )
    assert_rows(spark.table("customer_rfm"), "frequency_orders,monetary_total\n1,25")

    repriced_df = make(schema.PRODUCTS, "product_id,category,unit_price\n1,Toys,5")
    writer.replace(schema.PRODUCTS, repriced_df)
    report_df = spark.sql(
        "SELECT * FROM category_performance('toys', '2023-01-01', '2024-01-01')"
    )
    assert_rows(report_df, "total_units_sold,total_revenue\n4,20")


def test_late_arriving_large_order_is_split_into_blocks(
    spark, make, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "BLOCK_SIZE", 8)
    order_items_dir = str(tmp_path / "lines")
    database.read(schema.ORDER_ITEMS).write.parquet(order_items_dir)
    order_items_df = spark.read.parquet(order_items_dir)
    register_views(
        spark, database.tables().replacing(schema.ORDER_ITEMS, order_items_df)
    )
    large_order_items = (
        {"order_item_id": 10 + n, "order_id": 2, "product_id": n} for n in range(30)
    )
    make(schema.ORDER_ITEMS, large_order_items).write.mode("append").parquet(
        order_items_dir
    )
    spark.sql("REFRESH TABLE order_items")
    assert 30 * 29 // 2 in operator_row_counts(
        spark.table("basket_affinity"), "SortMergeJoin"
    )
    assert (
        spark.sql("SELECT sum(frequency) FROM basket_affinity").first()[0]
        == 30 * 29 // 2 + 1
    )


def test_stored_ledger_supports_daily_lookups_and_cli_queries(
    spark, database, tmp_path
):
    daily_df = daily_movements(database.read(schema.LEDGER), "2023-05-01", "2023-05-01")
    assert_rows(daily_df, "transaction_day,net_quantity\n2023-05-01,-3")
    main(["daily_business_kpis", database.folder, "--output", str(tmp_path / "kpis")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "kpis")), "report_date,revenue\n2023-05-01,6"
    )


def test_category_report_prunes_by_date_when_called_from_sql(
    spark, sample_dir, tmp_path
):
    tables = open_tables(spark, sample_dir)
    db = Database(spark, tmp_path)
    db.arrange(schema.LEDGER, tables.ledger)
    register_views(spark, tables.replacing(schema.LEDGER, db.read(schema.LEDGER)))
    query_template = (
        "SELECT * FROM category_performance('Electronics', '2023-01-01', '{}')"
    )
    one_week_df = spark.sql(query_template.format("2023-01-08"))
    assert max(operator_row_counts(one_week_df, "Scan")) < tables.ledger.count() / 3
    assert_matches_reference_sql(
        spark.sql(query_template.format("2023-12-31")),
        "category_performance",
        sample_dir,
    )


def run_month_end_close_sql(folder):
    """Run the month-end close in DuckDB, applying each step's SQL to the previous step's output."""
    with connect_duckdb(folder) as raw_conn, duckdb.connect() as target_conn:

        def materialize(name, statement, source_conn=target_conn):
            target_conn.register(
                "incoming", source_conn.sql(statement).to_arrow_table()
            )
            target_conn.sql(f"CREATE OR REPLACE TABLE {name} AS FROM incoming")

        validation_ctes = get_reference_sql("database_counts").partition(
            "SELECT 'table'"
        )[0]
        for table in schema.TABLES:
            materialize(
                table.name, f"{validation_ctes} FROM good_{table.name}", raw_conn
            )
        for feed in ("product_feed", "order_feed", "order_item_feed", "ledger_feed"):
            materialize(feed, f"FROM {feed}", raw_conn)
        upsert_jobs = {
            "products": "upsert_product_feed",
            "store_orders": "merge_order_feed",
        }
        for name, job in upsert_jobs.items():
            materialize(
                name, f"SELECT * EXCLUDE (origin) FROM ({get_reference_sql(job)})"
            )
        target_conn.sql("DELETE FROM order_feed")
        for name, feed in (
            ("order_items", "order_item_feed"),
            ("inventory_ledger", "ledger_feed"),
        ):
            inserted_sql = f"FROM ({get_reference_sql(f'append_{feed}')}) WHERE outcome = 'INSERTED'"
            feed_sql = f"SELECT * EXCLUDE (feed_id, received_at) FROM {feed}"
            materialize(
                name,
                f"FROM {name} UNION {feed_sql} SEMI JOIN ({inserted_sql}) USING (feed_id)",
            )

        statements = {table.name: f"FROM {table.name}" for table in schema.TABLES}
        for name in (*STANDARD_REPORTS, "category_performance", *DERIVED_REPORTS):
            month_end_sql = get_reference_sql(name).replace(
                "2023-12-31 12:00", "2024-01-31 12:00"
            )
            statements[name] = month_end_sql.replace("2023-10-02", "2023-11-02")
            if name != "category_performance":
                statements[name] = statements[name].replace("2023-12-31", "2024-01-31")
        for name, statement in statements.items():
            rows = target_conn.sql(statement).fetchall()
            yield name, len(rows), sum(
                v for r in rows for v in r if type(v) in (int, Decimal)
            )


def test_resumed_month_end_close_matches_reference_sql(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    with (
        interrupted_at(monkeypatch, "database/order_items", write=2, committed=True),
        pytest.raises(Interrupted),
    ):
        queries.apply_feeds_and_report(spark, data_dir, tmp_path)
    totals_df = queries.apply_feeds_and_report(spark, data_dir, tmp_path)
    assert_same_rows(collect_tuples(totals_df), run_month_end_close_sql(data_dir))
    assert violation_counts(Database(spark, tmp_path / "database").tables()).isEmpty()
