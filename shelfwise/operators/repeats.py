"""Duplicate id detection without shuffling every id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, coalesce, col, count, lit

from shelfwise.operators.id_blocks import id_bit, id_block
from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.session import fits_broadcast


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return a subset of a column's ids that includes all nulls and all occurrences of duplicates.

    Ids are nearly sequential, so each block of 64 is packed into one bitmap before the shuffle.
    Only a block with more rows than set bits can contain a duplicate.
    """
    ids = df.select(key)
    if fits_broadcast(ids):
        return ids
    block, bit = id_block(key), id_bit(key)
    is_candidate = count("*") > coalesce(bit_count(bit_or(bit)), lit(0))
    blocks = ids.groupBy(block.alias("block")).agg(is_candidate.alias("is_crowded"))
    candidate_blocks = materialize(blocks.filter("is_crowded"))
    if not fits_broadcast(candidate_blocks):
        return ids
    return ids.join(candidate_blocks, block.eqNullSafe(col("block")), "left_semi")
