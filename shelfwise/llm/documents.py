"""Column expressions for document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, struct, when, xxhash64


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that operators expect."""
    return docs.select(col("doc_id").cast("long"), text_column())


def text_column() -> Column:
    return col("text").cast("string")


def row_key() -> Column:
    """Build a key of ``doc_id`` and a text ``checksum`` for joining results back to source rows.

    Unlike the id alone, the struct is never null and distinguishes texts that share an id. Its
    fields are nullable to match a persisted key, so joining the two needs no cast or extra shuffle.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        when(text_column().isNotNull(), xxhash64(text_column())).alias("checksum"),
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def fold(n_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold in ``[0, n_folds)`` to split labelled rows."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
