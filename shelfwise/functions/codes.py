"""Movement types, order statuses and categories.

The predicates expect codes already normalised by ``shelfwise.sources.tables``, so on a stored
database they are simple equality filters that are pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, rtrim, upper

from shelfwise.functions.columns import ColumnOrName

# Movement types and order statuses referenced by the reports.
SALE = "SALE"
RETURN = "RETURN"
DAMAGE = "DAMAGE"
ADJUSTMENT = "ADJUSTMENT"
TRANSFER_OUT = "TRANSFER_OUT"
TRANSFER_IN = "TRANSFER_IN"
CANCELLED = "CANCELLED"
RETURNED = "RETURNED"


def normalize_code(code: ColumnOrName) -> Column:
    """Upper-case a code and trim trailing spaces. Leading spaces are significant."""
    return upper(rtrim(code))


def category_code() -> Column:
    """Return the normalised product category that reports use as a grouping key."""
    return normalize_code("category").alias("category")


def is_sale() -> Column:
    return col("transaction_type") == SALE


def is_return() -> Column:
    return col("transaction_type") == RETURN


def is_non_cancelled_order() -> Column:
    """Match orders with any non-null status other than CANCELLED, including returned orders."""
    return col("status") != CANCELLED


def is_returned_order() -> Column:
    return col("status") == RETURNED
