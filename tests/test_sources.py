"""Test table loading, CSV round trips, feeds and storage layouts."""

import gzip
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwise.functions.dates import moment
from shelfwise.operators.movements import filter_by_date_range
from shelfwise.schema import BRANDS, CUSTOMERS, LEDGER, LEDGER_FEED, PRODUCTS, SUPPLIERS
from shelfwise.sources import database
from shelfwise.sources.database import Database
from shelfwise.sources.feeds import split_by_arrival_time
from shelfwise.sources.profiles import copy_profile
from shelfwise.sources.queries import reload_text_export
from shelfwise.sources.table_set import SourceError
from shelfwise.sources.tables import apply_defaults, load_tables, read_table
from shelfwise.sources.text_files import export_csv, import_csv, unreadable_lines
from tests.support import (
    arrow_table,
    assert_matches_reference_sql,
    assert_rows,
    assert_same_rows,
    collect_tuples,
    write_tables,
)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="suppliers is missing"):
        load_tables(spark, str(tmp_path))


def test_missing_key_column_error_includes_column_name(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    pq.write_table(
        arrow_table(BRANDS, ()).drop_columns("brand_id"), tmp_path / "brands.parquet"
    )
    with pytest.raises(SourceError, match="key column brand_id"):
        load_tables(spark, data_dir)


def test_defaults_fill_missing_column_and_preserve_explicit_nulls(
    spark, make, tmp_path
):
    data_dir = write_tables(tmp_path, {})
    products = arrow_table(PRODUCTS, "product_id\n1").drop_columns("is_active")
    pq.write_table(products, tmp_path / "products.parquet")
    assert_rows(load_tables(spark, data_dir).products, "product_id,is_active\n1,true")
    explicit_df = make(PRODUCTS, "product_id,is_active\n1,\n2,false")
    assert_rows(
        apply_defaults(explicit_df, PRODUCTS), "product_id,is_active\n1,\n2,false"
    )


def test_csv_round_trip_preserves_special_characters(spark, make, tmp_path):
    rng = random.Random(0)
    # Build synthetic names from characters and tokens that a CSV parser treats specially.
    tokens = [*'",\\\n\r \t\0#N🛒', "\r\n", "NULL", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(1500)),
    ]
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 1, 2, 3, 4),
    ]
    rows = [
        {
            "customer_id": n,
            "first_name": text,
            "segment": text,
            "join_date": rng.choice(timestamps),
        }
        for n, text in enumerate(texts)
    ]
    original_df = make(CUSTOMERS, rows)
    target = Database(spark, tmp_path)[CUSTOMERS]
    export_csv(original_df, str(tmp_path / "csv"))
    import_csv(str(tmp_path / "csv"), CUSTOMERS, target)
    assert target.read().orderBy("customer_id").toArrow().equals(original_df.toArrow())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_csv_lines_are_quarantined(spark, tmp_path, line_end):
    # Synthetic export with two deliberately malformed lines.
    lines = [",".join(SUPPLIERS.columns), "1,Acme,PL,3", "2,Bolt,PL,soon", "3,Cog"]
    (tmp_path / "export.csv").write_text(line_end.join(lines))
    target = Database(spark, tmp_path)[SUPPLIERS]
    import_csv(str(tmp_path / "export.csv"), SUPPLIERS, target, line_end)
    assert_rows(target.read(), "supplier_id\n1")
    assert (
        sorted(line.strip() for (line,) in collect_tuples(unreadable_lines(target)))
        == lines[2:]
    )


def test_export_writes_gzipped_csv_with_header(spark, sample_dir, tmp_path):
    result_df = reload_text_export(spark, sample_dir, tmp_path)
    assert_matches_reference_sql(result_df, "reload_text_export", sample_dir)
    compressed = [
        path.read_bytes() for path in tmp_path.glob(f"export-*/{LEDGER.name}/*.csv.gz")
    ]
    texts = [gzip.decompress(data).decode() for data in compressed]
    assert {text.partition("\n")[0] for text in texts} == {",".join(LEDGER.columns)}
    assert sum(map(len, compressed)) < sum(map(len, texts)) / 2


def test_copy_profile_counts_value_and_null_mismatches(make):
    def make_brands(*rows):
        return make(BRANDS, [dict(zip(BRANDS.columns, row)) for row in rows])

    original_df = make_brands(
        (1, None, "a"), (2, "", "b"), (None, None, None), (4, "d", "d")
    )
    copy_df = make_brands(
        (1, "a", None), (2, None, "b"), (None, None, None), (0, "", ""), (4, "d", "d")
    )
    assert copy_profile(copy_df, original_df, BRANDS).first().differing_rows == 3


def test_arrival_batches_are_ordered_and_preserve_all_rows(spark, awkward_dir):
    feed_df = read_table(spark, awkward_dir, LEDGER_FEED).select(
        "received_at", "feed_id"
    )
    batches = [
        collect_tuples(batch_df) for batch_df in split_by_arrival_time(feed_df, 3)
    ]
    assert len(batches) == 3
    assert all(
        max(batch) < min(next_batch) for batch, next_batch in zip(batches, batches[1:])
    )
    assert_same_rows(sum(batches, []), collect_tuples(feed_df))


def count_scanned_rows(df):
    assert df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("layout", "column"),
    [
        (database.ORDERS_BY_CUSTOMER, "customer_id"),
        (database.LEDGER_BY_PRODUCT, "product_id"),
        (database.PRODUCTS_BY_SKU, "sku"),
    ],
)
def test_point_lookup_skips_most_rows_in_clustered_table(
    spark, data_root, tmp_path, layout, column
):
    df = read_table(spark, data_root / "sf0.1", layout.table)
    db = Database(spark, tmp_path)
    db.arrange(layout, df)
    lookup_key = df.agg(F.max(column)).first()[0]
    assert (
        count_scanned_rows(db.read(layout).filter(col(column) == lookup_key))
        < df.count() / 2
    )


def test_date_range_filter_skips_most_ledger_rows(spark, sample_dir, tmp_path):
    ledger_df = read_table(spark, sample_dir, LEDGER)
    db = Database(spark, tmp_path)
    db.arrange(LEDGER, ledger_df)
    date_range = moment("2023-03-01 10:00"), moment("2023-03-31")
    filtered_df = filter_by_date_range(db.read(LEDGER), *date_range)
    assert count_scanned_rows(filtered_df) < ledger_df.count() / 2
    assert filtered_df.count() == filter_by_date_range(ledger_df, *date_range).count()
