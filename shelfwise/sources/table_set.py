"""Source-independent access to the tables of one business."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shelfwise import schema
from shelfwise.functions.codes import normalize_code
from shelfwise.schema import Table


class SourceError(Exception):
    """Raised when a table or key column is missing, or an immutable input has changed."""


class Tables:
    """The eight tables, each loaded lazily on access.

    If they come from a database at ``stored_in``, each access reads the latest version.
    ``by_product`` reads a copy of the ledger that is clustered by product.
    """

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        stored_in: str | None = None,
        by_product: Callable[[], DataFrame] | None = None,
    ) -> None:
        self._read = read
        self._by_product = by_product
        self.stored_in = stored_in

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    def pinned(self) -> Tables:
        """Return a table set that pins each table to the version read on first access."""
        return Tables(
            cache(self._read), by_product=self._by_product and cache(self._by_product)
        )

    def replacing(self, table: Table, df: DataFrame) -> Tables:
        return Tables(
            lambda requested: df if requested == table else self[requested],
            self.stored_in,
        )

    def with_clean_codes(self) -> Tables:
        return Tables(lambda table: normalise_codes(self[table], table), self.stored_in)

    @property
    def suppliers(self) -> DataFrame:
        return self[schema.SUPPLIERS]

    @property
    def brands(self) -> DataFrame:
        return self[schema.BRANDS]

    @property
    def warehouses(self) -> DataFrame:
        return self[schema.WAREHOUSES]

    @property
    def customers(self) -> DataFrame:
        return self[schema.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[schema.PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[schema.ORDERS]

    @property
    def order_items(self) -> DataFrame:
        return self[schema.ORDER_ITEMS]

    @property
    def ledger(self) -> DataFrame:
        return self[schema.LEDGER]

    @property
    def ledger_by_product(self) -> DataFrame:
        """The ledger for per-product aggregations, clustered by product if such a copy exists.

        Clustering lets partial aggregation reduce the data before the shuffle. In date order,
        it achieves little reduction for a large catalogue.
        """
        return self._by_product() if self._by_product else self.ledger


def normalise_codes(
    df: DataFrame, table: Table, condition: Column | None = None
) -> DataFrame:
    """Normalise code columns for comparison, only in rows matching ``condition`` if given."""

    def normalise_column(name: str) -> Column:
        if condition is None:
            return normalize_code(name)
        return when(condition, normalize_code(name)).otherwise(col(name))

    code_columns = (field.name for field in table.fields if field.is_code)
    return df.withColumns({name: normalise_column(name) for name in code_columns})
