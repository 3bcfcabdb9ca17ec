"""Bitmap operations for comparing large sets of ids without shuffling every id.

Each block of 64 consecutive ids is packed into one 64-bit bitmap before the shuffle. Results are
exact for any ids, and the denser the ids, the less data is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
)

from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.session import broadcast_limit, fits_broadcast

_BYTES_PER_BLOCK = 16


def id_block(key: str) -> Column:
    return shiftright(key, 6)


def id_bit(key: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, lit(64)).cast("int")
    )


def build_id_bitmaps(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Aggregate a column's non-null ids into one ``_bits`` bitmap per ``_block``."""
    blocks = df.filter(isnotnull(key)).groupBy(id_block(key).alias("_block"))
    return blocks.agg(bit_or(id_bit(key)).alias("_bits"), *extra_aggs)


def with_membership(
    df: DataFrame, key: str, bitmaps: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column for whether each row's id is in ``bitmaps``; false for null ids."""
    joined = df.join(bitmaps, id_block(key) == col("_block"), "left")
    return joined.select(*df.columns, coalesce(_has_bit(key), lit(False)).alias(name))


def exclude_ids(df: DataFrame, key: str, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``bitmaps``."""
    return df.join(
        bitmaps, (id_block(key) == col("_block")) & _has_bit(key), "left_anti"
    )


def can_broadcast_bitmaps(df: DataFrame, key: str) -> bool:
    """Return whether an id column has no nulls and its bitmaps are small enough to broadcast."""
    counts = approx_count_distinct(id_block(key)), count_if(isnull(key))
    block_count, null_count = df.agg(*counts).first()
    return not null_count and block_count * _BYTES_PER_BLOCK <= broadcast_limit(
        df.sparkSession
    )


def try_build_missing_id_bitmaps(
    df: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame | None:
    """Build bitmaps of the ids in ``df`` missing from ``reference_df``, to replace a join to it.

    Return None if they are too large to broadcast, or if a matching block of ``reference_df``
    contains duplicate ids.
    """
    has_duplicates = (count("*") > bit_count(bit_or(id_bit(key)))).alias("repeats")
    reference_bitmaps = build_id_bitmaps(
        reference_df, key, has_duplicates
    ).withColumnRenamed("_bits", "known")
    missing_bits = col("_bits").bitwiseAND(bitwise_not(coalesce("known", lit(0))))
    missing_bitmaps = materialize(
        build_id_bitmaps(df, key)
        .join(reference_bitmaps, "_block", "left")
        .select("_block", missing_bits.alias("_bits"), "repeats")
        .filter((col("_bits") != 0) | col("repeats"))
    )
    if fits_broadcast(missing_bitmaps) and missing_bitmaps.filter("repeats").isEmpty():
        return missing_bitmaps.drop("repeats")
    return None


def _has_bit(key: str) -> Column:
    return col("_bits").bitwiseAND(id_bit(key)) != 0
