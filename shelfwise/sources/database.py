"""Storage and physical layouts for the eight tables under a single directory.

Clustered layouts replace database indexes. They use range partitioning rather than hash
bucketing, with the primary key as the last clustering column, so the rows of a skewed customer
or product are spread across several adjacent files instead of one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from shelfwise.operators.movements import DAY_COLUMN, movement_day
from shelfwise.runtime.session import target_file_count
from shelfwise.runtime.sizing import estimate_task_count
from shelfwise.schema import (
    ID,
    LEDGER,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TEXT,
    TIME,
    Table,
)
from shelfwise.sources.stored import KeyedTable, StoredTable
from shelfwise.sources.table_set import Tables


@dataclass(frozen=True)
class Layout:
    """The physical layout of one stored copy of a table.

    ``extras`` are columns added to the declared schema; they are null unless a job sets them.
    """

    name: str
    table: Table
    arranged_by: tuple[str, ...] = ()
    extras: tuple[StructField, ...] = ()
    takes_updates: bool = False

    @property
    def struct(self) -> StructType:
        return StructType([*self.table.struct, *self.extras])

    def completed(self, df: DataFrame) -> DataFrame:
        """Add this layout's derived columns to ``df``."""
        return (
            df.withColumn(DAY_COLUMN, movement_day())
            if _DAY_FIELD in self.extras
            else df
        )


_DAY_FIELD = StructField(DAY_COLUMN, DateType())
_DELIVERY_FIELDS = (StructField("feed_id", ID), StructField("received_at", TIME))
_ORIGIN_FIELD = StructField("origin", TEXT)

ORDERS_BY_CUSTOMER = Layout(
    ORDERS.name,
    ORDERS,
    ("customer_id", "order_date", "order_id"),
    (*_DELIVERY_FIELDS, StructField("changed_at", TIME), _ORIGIN_FIELD),
    takes_updates=True,
)
PRODUCTS_BY_SKU = Layout(
    PRODUCTS.name,
    PRODUCTS,
    ("sku", "product_id"),
    (*_DELIVERY_FIELDS, _ORIGIN_FIELD),
    takes_updates=True,
)
LEDGER_BY_DATE = Layout(
    LEDGER.name, LEDGER, (DAY_COLUMN, "ledger_id"), (_DAY_FIELD, *_DELIVERY_FIELDS)
)
LEDGER_BY_PRODUCT = Layout(
    f"{LEDGER.name}_by_product", LEDGER, ("product_id", "warehouse_id", "ledger_id")
)

_MAIN_LAYOUTS = {
    ORDERS: ORDERS_BY_CUSTOMER,
    PRODUCTS: PRODUCTS_BY_SKU,
    LEDGER: LEDGER_BY_DATE,
    ORDER_ITEMS: Layout(ORDER_ITEMS.name, ORDER_ITEMS, extras=_DELIVERY_FIELDS),
}


def main_layout(table: Table) -> Layout:
    """Return the table's primary layout, which reports read from and feeds write to."""
    return _MAIN_LAYOUTS.get(table, Layout(table.name, table))


class Database:
    """A directory of stored tables, created on first write, with one subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def __getitem__(self, table_or_layout: Table | Layout) -> StoredTable:
        layout = _as_layout(table_or_layout)
        path = f"{self.folder}/{layout.name}"
        schema = layout.struct
        if layout.takes_updates:
            key_cols = [layout.table.key]
            return KeyedTable(
                self.spark, path, key_cols, schema, arranged_by=layout.arranged_by
            )
        return StoredTable(self.spark, path, schema, arranged_by=layout.arranged_by)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df`` in its existing row order, without a shuffle."""
        self[table].replace(main_layout(table).completed(df))

    def arrange(
        self,
        table_or_layout: Table | Layout,
        df: DataFrame,
        label: str = "",
        *,
        sized_like: DataFrame | None = None,
    ) -> None:
        """Overwrite a table with ``df``, clustered according to its layout.

        If ``df`` is a join result, pass a scan of similar size as ``sized_like`` to estimate the
        partition count.
        """
        layout = _as_layout(table_or_layout)
        sizing_df = df if sized_like is None else sized_like
        num_partitions = (
            max(target_file_count(sizing_df), estimate_task_count(sizing_df))
            if layout.arranged_by
            else None
        )
        self[layout].replace(layout.completed(df), label, ranges=num_partitions)

    def read(self, table_or_layout: Table | Layout) -> DataFrame:
        """Read a stored table's declared columns, plus the ledger's day column if present."""
        layout = _as_layout(table_or_layout)
        return (
            self[layout]
            .read()
            .drop(*(field.name for field in layout.extras if field != _DAY_FIELD))
        )

    def tables(self) -> Tables:
        return Tables(
            self.read, stored_in=self.folder, by_product=self.ledger_by_product
        )

    def ledger_by_product(self) -> DataFrame:
        """Read the product-clustered ledger replica, or the primary if it is missing or stale."""
        ledger_commit = self[LEDGER].latest()
        replica_commit = self[LEDGER_BY_PRODUCT].latest()
        is_in_sync = (
            ledger_commit
            and replica_commit
            and replica_commit.label == ledger_commit.id
        )
        return self.read(LEDGER_BY_PRODUCT if is_in_sync else LEDGER)

    def sync_ledger_by_product(self) -> None:
        """Incrementally sync the product-clustered ledger replica by applying missing commits."""
        ledger = self[LEDGER]
        replica = self[LEDGER_BY_PRODUCT]
        synced_commit_ids = {commit.label for commit in replica.commits()}
        for index, commit in enumerate(ledger.commits()):
            if commit.id in synced_commit_ids:
                continue
            commit_df = ledger.read_commits([commit]).select(*LEDGER.columns)
            if index == 0:
                self.arrange(LEDGER_BY_PRODUCT, commit_df, commit.id)
            else:
                replica.append(
                    commit_df.sortWithinPartitions(*LEDGER_BY_PRODUCT.arranged_by),
                    commit.id,
                )


def _as_layout(table_or_layout: Table | Layout) -> Layout:
    return (
        table_or_layout
        if isinstance(table_or_layout, Layout)
        else main_layout(table_or_layout)
    )
