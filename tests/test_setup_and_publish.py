"""Test database setup, report publishing and the SQL layer."""

import pytest

from shelfwise import schema
from shelfwise.plans import publish
from shelfwise.plans.setup import (
    ConstraintError,
    setup_database,
    store_tables,
    violation_counts,
)
from shelfwise.plans.views import register_views
from shelfwise.sources.database import LEDGER_BY_PRODUCT, Database
from shelfwise.sources.tables import load_tables, open_tables
from tests.support import (
    Interrupted,
    assert_matches_reference_sql,
    assert_rows,
    assert_same_rows,
    interrupted_at,
    collect_tuples,
    write_tables,
)

ARGUMENTS = ("2023-12-31 12:00:00", "Electronics", "2023-01-01", "2023-12-31")


def commit_markers(folder):
    return set(folder.glob("**/_commits/[0-9]*"))


def test_rejections_cascade_and_record_all_reasons(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "raw",
        {
            schema.BRANDS: f"brand_id,brand_name\n1,Core\n2,{'x' * 51}\n3,Twin\n3,Twin\n,Keyless",
            schema.PRODUCTS: "product_id,sku,brand_id,unit_cost\n1,A,1,0\n2,B,2,1\n3,A,9,-1",
            schema.ORDER_ITEMS: "order_item_id,product_id,quantity\n1,1,1\n2,2,1\n3,,0",
            schema.LEDGER: "ledger_id,transaction_type,product_id\n1,sale ,1\n2,sale,3",
        },
    )
    database = Database(spark, tmp_path / "db")
    setup_database(source_dir, database)

    def get_rejection_reasons(table):
        return collect_tuples(database[table].rejected().select(table.key, "reasons"))

    duplicates = [(3, ["DUPLICATE_KEY"])] * 2
    assert_same_rows(
        get_rejection_reasons(schema.BRANDS),
        [(2, ["TOO_LONG:brand_name"]), *duplicates, (None, ["NULL_KEY"])],
    )
    assert dict(get_rejection_reasons(schema.PRODUCTS)) == {
        2: ["UNKNOWN_PARENT:brand_id"],
        3: ["UNKNOWN_PARENT:brand_id", "NEGATIVE_PRICE", "DUPLICATE_VALUE:sku"],
    }
    assert dict(get_rejection_reasons(schema.ORDER_ITEMS)) == {
        2: ["UNKNOWN_PARENT:product_id"],
        3: ["BAD_QUANTITY"],
    }
    assert_rows(database.read(LEDGER_BY_PRODUCT), "ledger_id,transaction_type\n1,SALE")

    write_tables(tmp_path / "raw", {schema.LEDGER: "ledger_id\n7"})
    setup_database(source_dir, database)
    assert_rows(database.read(LEDGER_BY_PRODUCT), "ledger_id\n7")
    assert get_rejection_reasons(schema.BRANDS) == []


def test_strict_mode_raises_on_invalid_tables_and_stores_valid_ones(
    spark, awkward_dir, tmp_path
):
    database = Database(spark, tmp_path / "db")
    with pytest.raises(ConstraintError, match="order_items BAD_QUANTITY"):
        store_tables(load_tables(spark, awkward_dir), database, strict=True)
    assert not (tmp_path / "db").exists()

    valid_dir = write_tables(tmp_path / "clean", {schema.BRANDS: "brand_id\n1"})
    store_tables(load_tables(spark, valid_dir), database, strict=True)
    assert_rows(database.read(schema.BRANDS), "brand_id\n1")


def test_restart_skips_committed_steps(spark, data_root, tmp_path, monkeypatch):
    def run_pipeline():
        return publish.build_and_publish(
            spark, data_root / "sf0.001", tmp_path / "out", *ARGUMENTS
        )

    for failure_point in ("database/products", "reports/customer_rfm"):
        with interrupted_at(monkeypatch, failure_point), pytest.raises(Interrupted):
            run_pipeline()
    outputs = run_pipeline()
    markers = commit_markers(tmp_path)
    assert len(outputs) == 16 and len(markers) == 9 + 16
    run_pipeline()
    assert commit_markers(tmp_path) == markers

    database = Database(spark, tmp_path / "out" / "database")
    assert violation_counts(database.tables()).isEmpty()
    stored_rows = {
        table: database.read(table).toArrow().to_pylist() for table in schema.TABLES
    }
    stored_dir = write_tables(tmp_path / "stored", stored_rows)
    for name, output in outputs.items():
        assert_matches_reference_sql(output.read(), name, stored_dir)


def test_views_reflect_source_table_changes(spark, make, awkward_dir, tmp_path):
    tables = open_tables(spark, awkward_dir)
    orders_dir = str(tmp_path / "orders")
    make(schema.ORDERS).write.parquet(orders_dir)
    register_views(spark, tables, "2000-01-01")
    register_views(
        spark,
        tables.replacing(schema.ORDERS, spark.read.parquet(orders_dir)),
        ARGUMENTS[0],
    )
    assert spark.table("customer_rfm").isEmpty()

    tables.orders.write.mode("append").parquet(orders_dir)
    spark.sql("REFRESH TABLE store_orders")
    assert_matches_reference_sql(
        spark.table("customer_rfm"), "customer_rfm", awkward_dir
    )

    report_df = spark.sql(
        "SELECT * FROM category_performance(?, ?, ?)", list(ARGUMENTS[1:])
    )
    assert_matches_reference_sql(report_df, "category_performance", awkward_dir)
