"""Test that feeds are ingested exactly once regardless of batching, replays or interruptions."""

import pytest
from pyspark.sql.functions import array_contains, col, isnull, rtrim, upper

from shelfwise import schema
from shelfwise.plans import inserts, merges, queries, refresh
from shelfwise.sources.database import LEDGER_BY_PRODUCT, Database
from shelfwise.sources.feeds import split_by_arrival_time
from shelfwise.sources.stored import StoredTable
from shelfwise.sources.tables import open_raw_tables, open_tables
from tests.support import (
    Interrupted,
    assert_matches_reference_sql,
    assert_rows,
    assert_same_rows,
    interrupted_at,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("name", "table", "write", "committed"),
    [
        ("append_ledger_feed", "/inventory_ledger", 3, False),
        ("append_order_item_feed", "/order_items", 2, True),
        ("merge_order_feed", "/store_orders", 3, False),
        ("upsert_product_feed", "/products", 2, True),
        ("refresh_daily_kpis", "/daily_kpis", 2, True),
        ("refresh_basket_affinity", "/pair_counts", 2, False),
    ],
)
def test_interrupted_job_can_be_retried(
    spark, awkward_dir, tmp_path, monkeypatch, name, table, write, committed
):
    job = getattr(queries, name)
    with interrupted_at(monkeypatch, table, write, committed=committed), pytest.raises(
        Interrupted
    ):
        job(spark, awkward_dir, tmp_path)
    assert_matches_reference_sql(job(spark, awkward_dir, tmp_path), name, awkward_dir)


def test_append_updates_both_ledger_copies(spark, awkward_dir, tmp_path):
    raw_tables = open_raw_tables(spark, awkward_dir)
    database = Database(spark, tmp_path)
    database.arrange(schema.LEDGER, raw_tables.ledger)
    database.sync_ledger_by_product()
    outcomes_df = queries.append_ledger_feed(spark, awkward_dir, tmp_path, batches=3)
    assert_matches_reference_sql(outcomes_df, "append_ledger_feed", awkward_dir)

    inserted_df = (
        raw_tables[schema.LEDGER_FEED]
        .distinct()
        .join(
            outcomes_df.filter(col("outcome") == inserts.INSERTED),
            "feed_id",
            "left_semi",
        )
        .withColumn("transaction_type", upper(rtrim("transaction_type")))
    )
    expected = collect_tuples(raw_tables.ledger) + collect_tuples(
        inserted_df.select(*schema.LEDGER.columns)
    )
    for table in (schema.LEDGER, LEDGER_BY_PRODUCT):
        assert_same_rows(
            collect_tuples(database.read(table).select(*schema.LEDGER.columns)),
            expected,
        )


def test_order_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    raw_tables = open_raw_tables(spark, awkward_dir)
    database = Database(spark, tmp_path)
    database.arrange(schema.ORDERS, raw_tables.with_clean_codes().orders)
    feed_df = raw_tables[schema.ORDER_FEED]
    older_df, newer_df = split_by_arrival_time(feed_df, 2)
    for batch_df in (newer_df, older_df, older_df):
        merges.merge_orders(database, batch_df, raw_tables)
    merged_df = merges.read_with_origin(database, schema.ORDERS)
    assert_matches_reference_sql(merged_df, "merge_order_feed", awkward_dir)

    rejected_df = merges.rejected_deliveries(database[schema.ORDERS], schema.ORDER_FEED)
    null_key_df = rejected_df.filter(array_contains("reasons", "NULL_KEY")).drop(
        "reasons"
    )
    assert_same_rows(
        collect_tuples(null_key_df),
        set(collect_tuples(feed_df.filter(isnull("order_id")))),
    )


def test_product_upsert_preserves_ids_and_ignores_stale_rows(
    spark, make, empty_dir, tmp_path
):
    database = Database(spark, tmp_path)
    parent_tables = open_tables(spark, empty_dir)
    database[schema.PRODUCTS].replace(make(schema.PRODUCTS, "product_id,sku\n7,OLD"))
    for rows in (
        "2,2024-01-02,B,2\n3,2024-01-03,A,3\n4,2024-01-03,OLD,n/a",
        "1,2024-01-01,B,1\n5,2024-01-04,A,5\n6,2024-01-04,C,6",
    ):
        batch_df = make(
            schema.PRODUCT_FEED, f"feed_id,received_at,sku,unit_price\n{rows}"
        )
        merges.upsert_products(database, batch_df, parent_tables)
    assert_rows(
        database.read(schema.PRODUCTS),
        "product_id,sku,unit_price\n7,OLD,\n8,B,2\n9,A,5\n10,C,6",
    )
    rejected_df = merges.rejected_deliveries(
        database[schema.PRODUCTS], schema.PRODUCT_FEED
    )
    (rejected_row,) = rejected_df.collect()
    assert (rejected_row.unit_price, rejected_row.reasons) == (
        "n/a",
        ["NOT_A_NUMBER:unit_price"],
    )


@pytest.mark.parametrize(
    ("name", "report_type", "table", "feed"),
    [
        (
            "refresh_daily_kpis",
            refresh.DailyDashboard,
            schema.LEDGER,
            schema.LEDGER_FEED,
        ),
        (
            "refresh_basket_affinity",
            refresh.PairCounts,
            schema.ORDER_ITEMS,
            schema.ORDER_ITEM_FEED,
        ),
    ],
)
def test_incremental_refresh_with_overlapping_batches_matches_full_recompute(
    spark, awkward_dir, tmp_path, name, report_type, table, feed
):
    tables = open_tables(spark, awkward_dir)
    log = StoredTable(spark, str(tmp_path / "log"), table.struct)
    report = report_type(spark, str(tmp_path / "report"))
    for batch_df in (split_by_arrival_time(tables[feed], 2)[0], tables[feed]):
        refresh.append_new_rows(log, tables[table], batch_df, table)
        report.refresh(tables[table], log, tables.products)
    assert_matches_reference_sql(report.read(), name, awkward_dir)


def test_extracts_are_partitioned_by_category_and_overwritten(
    spark, awkward_dir, tmp_path
):
    queries.category_report_batch(
        spark, awkward_dir, tmp_path, "2021-01-01", "2025-01-01"
    )
    report_df = queries.category_report_batch(spark, awkward_dir, tmp_path)
    assert_matches_reference_sql(report_df, "category_report_batch", awkward_dir)
    partition_dirs = {file.rsplit("/", 1)[0] for file in report_df.inputFiles()}
    assert len(partition_dirs) == report_df.select("category").distinct().count()
