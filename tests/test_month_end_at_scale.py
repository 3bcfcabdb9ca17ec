"""Test that month-end close steps produce exact results without full-table shuffles."""

from collections import Counter
from decimal import Decimal

import pytest

from shelfwise import schema
from shelfwise.baskets.affinity import basket_affinity
from shelfwise.operators import groups
from shelfwise.plans import inserts, month_end, views
from shelfwise.plans.setup import store_tables
from shelfwise.quality.screening import validate_rows
from shelfwise.runtime import sizing
from shelfwise.sales.daily import compute_daily_totals
from shelfwise.sources.database import LEDGER_BY_DATE, LEDGER_BY_PRODUCT, Database
from shelfwise.sources.stored import KeyedTable, StoredTable
from shelfwise.sources.tables import open_raw_tables
from tests.support import (
    Interrupted,
    assert_rows,
    executed_nodes,
    interrupted_at,
    settings,
    collect_tuples,
    write_tables,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1
LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "16k"}
MOVEMENTS_HEADER = "ledger_id,product_id,quantity_change,transaction_type"


def count_shuffled_rows(df):
    """Return the total number of records written by all shuffles in a query."""
    shuffles = (node for node in executed_nodes(df) if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


@pytest.fixture
def shop(spark, tmp_path):
    """Create a database with one sale, plus feeds that double the price and add another sale."""
    contents = {
        schema.PRODUCTS: "product_id,sku,unit_price\n1,A,2",
        schema.LEDGER: f"{MOVEMENTS_HEADER}\n1,1,-3,SALE",
        schema.PRODUCT_FEED: "feed_id,received_at,sku,unit_price\n1,2024-01-01,A,4",
        schema.LEDGER_FEED: f"feed_id,received_at,{MOVEMENTS_HEADER}\n1,2024-01-01,2,1,-1,SALE",
    }
    raw_tables = open_raw_tables(spark, write_tables(tmp_path / "raw", contents))
    database = Database(spark, tmp_path / "db")
    store_tables(raw_tables, database)
    database.sync_ledger_by_product()
    views.register_views(spark, database.tables())
    return database, raw_tables


def validate_orders(spark, folder, parent_keys, foreign_keys):
    contents = {
        schema.CUSTOMERS: [{"customer_id": key} for key in parent_keys],
        schema.ORDERS: [
            {"order_id": n, "customer_id": key} for n, key in enumerate(foreign_keys)
        ],
    }
    tables = open_raw_tables(spark, write_tables(folder, contents))
    return validate_rows(tables.orders, schema.ORDERS, tables, "order_id")


def test_foreign_key_validation_avoids_shuffle(spark, tmp_path):
    orphan_keys = {LOWEST, -65, -1, 63, 64, 20_000, HIGHEST}
    parent_keys = [
        key
        for key in (LOWEST + 1, *range(-100, 20_000), HIGHEST - 1)
        if key not in orphan_keys
    ]
    foreign_keys = [*parent_keys, *orphan_keys, *orphan_keys, None]
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        validated_df = validate_orders(spark, tmp_path, parent_keys, foreign_keys)
        assert count_shuffled_rows(validated_df) == 0
        rows = validated_df.collect()
    assert Counter(row.customer_id for row in rows) == Counter(foreign_keys)
    for row in rows:
        is_orphan = row.customer_id in orphan_keys
        assert row.reasons == (["UNKNOWN_PARENT:customer_id"] if is_orphan else None)


@pytest.mark.parametrize(
    ("known", "referenced"),
    [([*range(20_000), 7], range(20_001)), (range(20_000), range(0, 2_000_000, 100))],
    ids=["repeated_parent", "many_scattered_orphans"],
)
def test_foreign_key_validation_matches_plain_join(spark, tmp_path, known, referenced):
    def validate_with_threshold(threshold):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            validated_df = validate_orders(
                spark, tmp_path / threshold, known, referenced
            )
            return collect_tuples(validated_df.orderBy("order_id"))

    assert validate_with_threshold("16k") == validate_with_threshold("10m")


def test_large_batch_detects_duplicate_keys_without_full_shuffle(
    spark, make, tmp_path, monkeypatch, no_broadcasts
):
    database = Database(spark, tmp_path)
    original_append = StoredTable.append
    shuffled_row_counts = []
    database.replace(
        schema.LEDGER, make(schema.LEDGER, ({"ledger_id": n} for n in range(20_000)))
    )
    for parent in (schema.PRODUCTS, schema.WAREHOUSES):
        database.replace(parent, make(parent, [{parent.key: 1}]))

    def append_spy(table, df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_append(table, df)

    monkeypatch.setattr(StoredTable, "append", append_spy)
    batch_df = make(
        schema.LEDGER_FEED, "feed_id,ledger_id\n1,63\n2,19999\n3,20000\n4,20000\n5,-1"
    )
    inserts.append_movements(database, batch_df, database.tables())
    assert_rows(
        inserts.delivery_outcomes(database[schema.LEDGER]),
        "feed_id,outcome\n1,DUPLICATE_KEY\n2,DUPLICATE_KEY\n"
        "3,INSERTED\n4,DUPLICATE_KEY\n5,INSERTED",
    )
    assert max(shuffled_row_counts) < 1_000


@pytest.mark.parametrize("null_changes", [False, True])
def test_large_upsert_merges_on_read_without_shuffling_base_table(
    spark, tmp_path, null_changes
):
    def make_versioned_df(keys, version):
        return spark.createDataFrame(
            [(key, version) for key in keys], "id long, version int"
        )

    base_keys = [None, LOWEST, *range(-10, 30_000)]
    upsert_keys = [LOWEST, -1, *range(20_000, 40_000), *[None] * null_changes]
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(make_versioned_df(base_keys, 1))
    table.upsert(make_versioned_df(upsert_keys, 2))
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        merged_df = table.read()
        assert null_changes or count_shuffled_rows(merged_df) < 1_000
        expected = dict.fromkeys(base_keys, 1) | dict.fromkeys(upsert_keys, 2)
        assert Counter(collect_tuples(merged_df)) == Counter(expected.items())


def test_daily_totals_shuffle_each_movement_once(make, no_broadcasts):
    keys = range(5_000)
    products_df = make(
        schema.PRODUCTS, ({"product_id": n, "unit_price": Decimal(2)} for n in keys)
    )
    ledger_df = make(
        schema.LEDGER,
        "\n".join([MOVEMENTS_HEADER, *(f"{n},{n},-1,SALE" for n in keys)]),
    )
    totals_df = compute_daily_totals(ledger_df, products_df)
    assert (
        count_shuffled_rows(totals_df) < ledger_df.count() + products_df.count() + 100
    )
    assert_rows(totals_df, "revenue_cents,sold_items\n1000000,5000")


def test_product_aggregates_use_ledger_by_product_only_when_in_sync(spark, make, shop):
    database, _ = shop

    def assert_report(expected_revenue, uses_ledger_by_product):
        report_df = spark.table("abc_classification")
        assert_rows(report_df, f"revenue\n{expected_revenue}")
        assert (
            any(LEDGER_BY_PRODUCT.name in path for path in report_df.inputFiles())
            == uses_ledger_by_product
        )

    assert_report(6, uses_ledger_by_product=True)
    sale_df = make(schema.LEDGER, f"{MOVEMENTS_HEADER}\n2,1,-1,SALE")
    database[schema.LEDGER].append(LEDGER_BY_DATE.completed(sale_df))
    assert_report(8, uses_ledger_by_product=False)
    database.sync_ledger_by_product()
    assert_report(8, uses_ledger_by_product=True)
    database.replace(
        schema.LEDGER, make(schema.LEDGER, f"{MOVEMENTS_HEADER}\n3,1,-5,SALE")
    )
    assert_report(10, uses_ledger_by_product=False)


def test_apply_feeds_sets_partition_size_and_refreshes_view_once(
    spark, shop, monkeypatch
):
    original_report = views.STANDARD_REPORTS["abc_classification"]
    original_append = StoredTable.append
    refresh_calls, partition_sizes = [], set()

    def report_spy(*args):
        refresh_calls.append(args)
        return original_report(*args)

    def append_spy(*args):
        partition_sizes.add(
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        )
        return original_append(*args)

    monkeypatch.setitem(views.STANDARD_REPORTS, "abc_classification", report_spy)
    monkeypatch.setattr(StoredTable, "append", append_spy)
    month_end.apply_feeds(*shop)
    assert_rows(spark.table("abc_classification"), "revenue\n16")
    assert len(refresh_calls) == 1
    assert partition_sizes == {str(sizing.SHUFFLED_BYTES_PER_TASK)}


def test_views_reflect_feeds_committed_before_failure(spark, shop, monkeypatch):
    with interrupted_at(monkeypatch, "db/inventory_ledger"), pytest.raises(Interrupted):
        month_end.apply_feeds(*shop)
    assert_rows(spark.table("abc_classification"), "revenue\n12")


@pytest.mark.parametrize("block_size", [2, groups.BLOCK_SIZE])
def test_basket_affinity_excludes_unknown_products(make, monkeypatch, block_size):
    monkeypatch.setattr(groups, "BLOCK_SIZE", block_size)
    products_df = make(schema.PRODUCTS, "product_id,product_name\n1,a\n2,b\n4,c\n4,d")
    lines = ({"order_id": 1, "product_id": key} for key in (1, 1, 2, 3, 4, None))
    assert_rows(
        basket_affinity(make(schema.ORDER_ITEMS, lines), products_df),
        "name_a,name_b,frequency\na,b,2\na,c,4\na,d,4\nb,c,2\nb,d,2",
    )


def test_basket_affinity_aggregates_order_lines_before_shuffle(make, no_broadcasts):
    products_df = make(schema.PRODUCTS, ({"product_id": n} for n in range(10)))
    lines = (
        {"order_item_id": n, "order_id": n // 10, "product_id": n % 10}
        for n in range(10_000)
    )
    assert (
        count_shuffled_rows(
            basket_affinity(make(schema.ORDER_ITEMS, lines), products_df)
        )
        < 5_000
    )


def test_control_totals_stay_exact_beyond_64_bits(spark):
    price = Decimal("999999999999.99")
    amount = Decimal("9999999999999999.99")
    rows = [(HIGHEST, 2**31 - 1, price, amount)] * 5
    rows += [(LOWEST, -1, Decimal("-0.29"), Decimal("-0.01")), (None,) * 4]
    numeric_df = spark.createDataFrame(
        rows, "a long, b int, c decimal(14,2), d decimal(18,2)"
    )
    dfs_by_name = {
        "all": numeric_df,
        "none": numeric_df.limit(0),
        "text": numeric_df.selectExpr("'x'"),
    }
    expected_total = sum(value for row in rows for value in row if value is not None)
    assert_rows(
        month_end.control_totals(dfs_by_name),
        f"object_name,row_count,control_total\nall,7,{expected_total}\nnone,0,0\ntext,7,0",
    )
