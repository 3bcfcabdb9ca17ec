"""Test data builders and assertion helpers. All rows built here are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from configparser import ConfigParser
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType

from shelfwise import schema
from shelfwise.schema import Table
from shelfwise.sources.stored import StoredTable
from shelfwise.sql_twins import get_reference_sql

FEEDS = (
    schema.ORDER_FEED,
    schema.ORDER_ITEM_FEED,
    schema.LEDGER_FEED,
    schema.PRODUCT_FEED,
)
INPUTS = (*schema.TABLES, *FEEDS)

_RESULT_TYPES = ConfigParser()
_RESULT_TYPES.read(Path(__file__).with_name("result_types.ini"))

_PARSERS = {
    "long": int,
    "integer": int,
    "decimal": Decimal,
    "double": float,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "boolean": lambda text: text == "true",
    "string": str,
}


def parse_rows(text: str, types: Mapping[str, DataType]) -> list[dict]:
    """Parse comma-separated text with a header into typed rows. Empty fields become null."""
    columns, *lines = (line.strip().split(",") for line in text.strip().splitlines())
    return [
        {
            name: _PARSERS[types[name].typeName()](cell) if cell else None
            for name, cell in zip(columns, line, strict=True)
        }
        for line in lines
    ]


def arrow_table(table: Table, rows: str | Iterable[dict]) -> pa.Table:
    if isinstance(rows, str):
        rows = parse_rows(rows, {field.name: field.data_type for field in table.fields})
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.struct))


class RowFactory:
    """Create DataFrames with a table's declared schema. Omitted columns are null."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def __call__(self, table: Table, rows: str | Iterable[dict] = ()) -> DataFrame:
        return self._spark.createDataFrame(arrow_table(table, rows), table.struct)


def write_tables(
    folder: Path, rows_by_table: Mapping[Table, str | Iterable[dict]]
) -> str:
    """Write all tables and feeds to a directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUTS:
        data = arrow_table(table, rows_by_table.get(table, ()))
        pq.write_table(data, folder / f"{table.name}.parquet")
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUTS:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_rows(df: DataFrame, expected_csv: str, *, ordered: bool = False) -> None:
    """Assert that ``df`` has exactly the expected rows, comparing only the CSV header's columns."""
    columns = expected_csv.split()[0].split(",")
    types = {field.name: field.dataType for field in df.schema}
    expected = [tuple(row.values()) for row in parse_rows(expected_csv, types)]
    actual = collect_tuples(df.select(*columns))
    if ordered:
        assert actual == expected, f"{actual} != {expected}"
    assert_same_rows(actual, expected)


def assert_column_types(df: DataFrame, name: str) -> None:
    actual = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
    assert actual == " ".join(_RESULT_TYPES["queries"][name].split()), actual


def assert_matches_reference_sql(df: DataFrame, name: str, folder: str) -> None:
    assert_column_types(df, name)
    with connect_duckdb(folder) as connection:
        reference = connection.sql(get_reference_sql(name))
        assert df.columns == reference.columns, f"{df.columns} != {reference.columns}"
        assert_same_rows(collect_tuples(df), reference.fetchall())


def executed_nodes(df: DataFrame) -> list:
    """Run a query and return the nodes of its final physical plan, including subqueries.

    Reused nodes are listed once.
    """

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def get_children(node) -> list:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        if name.endswith("QueryStage"):
            return [node.plan()]
        return seq_to_list(node.children()) + seq_to_list(node.subqueries())

    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += get_children(node)
    return list({node.id(): node for node in nodes}.values())


def operator_row_counts(df: DataFrame, name_prefix: str) -> list[int]:
    """Run a query and return the output row count of each operator matching ``name_prefix``."""
    nodes = (
        node for node in executed_nodes(df) if node.nodeName().startswith(name_prefix)
    )
    return [node.metrics().apply("numOutputRows").value() for node in nodes]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Interrupted(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def interrupted_at(
    monkeypatch, path_part: str, write: int = 1, *, committed: bool = False
):
    """Make the n-th write to a matching stored table fail, just before or after its commit."""
    original_publish, write_count = StoredTable._publish, 0

    def publish(table: StoredTable, commit) -> None:
        nonlocal write_count
        is_match = path_part in table.path
        write_count += is_match
        should_fail = is_match and write_count == write
        if committed or not should_fail:
            original_publish(table, commit)
        if should_fail:
            raise Interrupted(table.path)

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_publish", publish)
        yield
    assert write_count >= write, "the job never reached the write that was to fail"


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate small tables and feeds of mostly edge cases: nulls, ties, duplicates, boundaries."""
    generator = _EdgeCaseValueGenerator(seed)
    rows_by_table = {}
    for table in schema.TABLES:
        keys = generator.keys[table.key]
        rows_by_table[table] = [
            {**generator.row(table), table.key: key} for key in keys
        ]
    for feed in FEEDS:
        rows = [
            {**generator.row(feed), "feed_id": key, "received_at": generator.arrival()}
            for key in generator.random.sample(range(-20, 400), 90)
        ]
        rows_by_table[feed] = rows + generator.random.choices(rows[:8], k=40)
    return rows_by_table


class _EdgeCaseValueGenerator:
    SIZES = {
        "supplier_id": 5,
        "brand_id": 4,
        "warehouse_id": 5,
        "customer_id": 22,
        "product_id": 18,
        "order_id": 120,
        "order_item_id": 700,
        "ledger_id": 900,
    }
    NAMES = (
        *("Mug", "mug", "Mug ", "", "NULL", 'a,"b"\\', "two\nlines", "🛒"),
        *("Caf\N{LATIN SMALL LETTER E WITH ACUTE}", "Cafe\N{COMBINING ACUTE ACCENT}"),
    )
    TEXTS = {
        "status": ("COMPLETED",) * 4
        + ("RETURNED", "returned  ", "Cancelled ", " CANCELLED"),
        "transaction_type": (
            "SALE",
            "SALE",
            "sale  ",
            " SALE",
            "RETURN",
            "Return ",
            "RESTOCK",
        ),
        "category": (
            "Electronics",
            "electronics  ",
            " Electronics",
            "Tools/DIY",
            "",
            "a=b%2F",
        ),
        "sku": ("", "s1", "S1 ", *(f"S{number}" for number in range(30))),
    }
    TYPED = ("1.5", " 2.345 ", "7", "-0.004", "0999.994", "12." + "9" * 60) * 5 + (
        *(
            "-0.005",
            "999.995",
            "99999999.995",
            "1,5",
            "",
            "n/a",
            "1e3",
            ".5",
            "5.",
            "3\n",
            "\t3",
        ),
    )
    BOUNDARIES = (
        "2021-12-31",
        "2022-01-08",
        "2023-01-01",
        "2023-06-30 12:00",
        "2023-09-03",
        "2023-10-01",
        "2023-10-02 12:00",
        "2023-11-01",
        "2023-12-31",
        "2023-12-31 12:00",
        "2024-01-01",
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.keys = {
            name: [2**40 + size, *self.random.sample(range(-3, 2 * size), size - 1)]
            for name, size in self.SIZES.items()
        }
        self.keys["reference_id"] = self.keys["order_id"]

    def row(self, table: Table) -> dict:
        return {field.name: self.value(field, table in FEEDS) for field in table.fields}

    def arrival(self) -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=12 * self.random.randrange(8))

    def value(self, field: schema.Field, in_feed: bool) -> object:
        choice = self.random.choice
        rand = self.random.random()
        if rand < 0.08:
            return None
        if field.name in self.keys:
            valid_keys = self.keys[field.name]
            if rand < (0.3 if in_feed else 0.13):
                return 2**50 + self.random.randrange(8)
            return valid_keys[int(len(valid_keys) * self.random.random() ** 2)]
        if field.data_type == schema.TEXT:
            if field.max_length is None:
                return choice(self.TYPED)
            if rand < 0.13:
                return "é" * field.max_length + choice(["", "  ", "x"])
            return choice(self.TEXTS.get(field.name, self.NAMES))
        if field.data_type == schema.TIME:
            offset = choice(
                [
                    timedelta(microseconds=choice([-1, 0, 1])),
                    timedelta(choice(range(-9, 3))),
                ]
            )
            return datetime.fromisoformat(choice(self.BOUNDARIES)) + offset
        if isinstance(field.data_type, DecimalType):
            return Decimal(
                choice(["0", "-4.00", "0.01", "2.00", "2.00", "19.99", "999.99"])
            )
        if field.data_type == schema.FLAG:
            return choice([True, False])
        return choice([-60, -11, -5, -1, -1, 0, 1, 1, 2, 5, 11, 60])
