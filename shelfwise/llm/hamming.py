"""Exact search for 64-bit fingerprints within a Hamming radius, using tiled comparisons.

A *tile* is a bounded array of distinct fingerprints with the same population count (popcount). The
popcount difference is a lower bound on Hamming distance, so only tiles whose popcounts are within
the radius are paired. Each pair is compared exhaustively using XOR and popcount.

The cost is quadratic in the number of fingerprints per *bucket* of tiles. When it is cheaper,
fingerprints are hash-partitioned into many buckets under several bit masks, so that any two within
the radius share at least one bucket (the pigeonhole argument of Manku et al., 2007). No edges are
lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from shelfwise.llm.tasks import Columns, map_batches, checkpoint_to_parquet
from shelfwise.operators.joins import lookup_join

TILE_SIZE = 8192
BUCKET_SIZE = 65_536
# Number of comparisons per block, sized to fit in the CPU cache.
_BLOCK_CELLS = 1 << 17
# Stride between buckets in the class id, large enough for a popcount plus the radius.
_CLASSES_PER_BUCKET = 256


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    pool_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) connecting each ``fingerprint`` to all within the radius.

    Each tile pair emits only a spanning forest of its edges, so a dense cluster of n fingerprints
    produces about n rows per pair instead of n squared. ``tile_size`` and ``pool_size`` (the target
    bucket size) do not affect the connected components.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    distinct_df = checkpoint_to_parquet(fingerprints.select("fingerprint").distinct())
    bucket_ids = _assign_buckets(*plan_buckets(distinct_df.count(), radius, pool_size))
    bucketed_df = distinct_df.select(
        "fingerprint", explode(bucket_ids).alias("pool")
    ).select(
        "fingerprint",
        (col("pool") * _CLASSES_PER_BUCKET + bit_count("fingerprint")).alias("class"),
    )
    classes_df = checkpoint_to_parquet(
        bucketed_df.groupBy("class").agg(ceil(F.count("*") / tile_size).alias("slices"))
    )
    tiles_df = (
        lookup_join(bucketed_df, classes_df, "class", spread_by="fingerprint")
        .groupBy(_tile_key(col("class"), pmod(xxhash64("fingerprint"), "slices")))
        .agg(collect_list("fingerprint"))
    )
    pairs_df = (
        _get_tile_pairs(classes_df, radius)
        .join(tiles_df.toDF("one", "ones"), "one")
        .join(tiles_df.toDF("other", "others"), "other")
        .select("ones", "others")
    )
    return checkpoint_to_parquet(
        map_batches(pairs_df, partial(_compare, radius=radius), "one long, other long")
    )


def plan_buckets(count: int, radius: int, pool_size: int) -> tuple[list[int], int]:
    """Return the lowest-cost bit masks for bucketing and the number of buckets per mask.

    When split into ``radius + n`` blocks, two fingerprints within the radius match exactly on at
    least n blocks. With n = 0 there is one empty mask and therefore a single bucket.
    """

    def count_buckets(n_matching: int) -> int:
        n_bits = n_matching * (64 // max(radius + n_matching, 1))
        return max(min(2**n_bits, math.ceil(count / pool_size)), 1)

    candidates = range(min(4, 64 - radius) + 1)
    n_matching = min(
        candidates, key=lambda n: math.comb(radius + n, n) / count_buckets(n)
    )
    n_blocks = radius + n_matching
    block_masks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, n_matching)
    ], count_buckets(n_matching)


def _assign_buckets(masks: list[int], buckets_per_mask: int) -> Column:
    def get_bucket_id(index: int, mask: int) -> Column:
        masked_bits = col("fingerprint").bitwiseAND(
            lit(mask - (mask >> 63 << 64)).cast("long")
        )
        return (
            pmod(xxhash64(masked_bits, lit(index)), lit(buckets_per_mask))
            + index * buckets_per_mask
        )

    return array(*(get_bucket_id(index, mask) for index, mask in enumerate(masks)))


def _tile_key(class_id: Column, slice_id: Column) -> Column:
    return struct(class_id.alias("class"), slice_id.alias("slice"))


def _get_tile_pairs(classes_df: DataFrame, radius: int) -> DataFrame:
    """Return unordered pairs of tiles in the same bucket whose popcounts are within the radius."""
    slice_ids = sequence(lit(0), col("slices") - 1)
    tiles_df = classes_df.select(
        explode(transform(slice_ids, lambda n: _tile_key(col("class"), n)))
    )
    candidate_class = explode(sequence("one.class", col("one.class") + radius))
    return (
        tiles_df.toDF("one")
        .withColumn("reached", candidate_class)
        .join(tiles_df.toDF("other"), col("reached") == col("other.class"))
        .filter(col("one") <= col("other"))
    )


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    for batch in batches:
        for left, right in zip(batch["ones"], batch["others"]):
            nodes = np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
            roots = nodes[
                _find_component_roots(nodes.view(np.uint64), len(left), radius)
            ]
            if (is_non_root := roots != nodes).any():
                yield {"one": nodes[is_non_root], "other": roots[is_non_root]}


def _find_component_roots(nodes: np.ndarray, split: int, radius: int) -> np.ndarray:
    """Return the lowest node index in each node's connected component.

    Only edges between ``nodes[:split]`` and ``nodes[split:]`` are considered.
    """
    left, right = nodes[:split], nodes[split:]
    roots = np.arange(len(nodes))
    step = max(_BLOCK_CELLS // len(right), 1)
    for start in range(0, split, step):
        distances = np.bitwise_count(left[start : start + step, None] ^ right)
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            roots = _union_components(roots, rows + start, columns + split)
    return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
