"""Joins and unions for large, skewed inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    grouping,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from shelfwise.functions.columns import ColumnOrName
from shelfwise.runtime.session import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
SALTS_PER_PARTITION = 8
TINY_BYTES = 256 * 1024
MAX_KEY_RANGES = 48


class SkewJoiner:
    """Salted many-to-one joins from a large table whose join keys may be skewed.

    ``keys`` are the join key columns. ``spread_by`` names a column that varies among rows with
    the same key, usually their id. The salt is its hash, so a retried task sends every row to
    the same partition.
    """

    def __init__(self, rows: DataFrame, *keys: str, spread_by: ColumnOrName) -> None:
        self._rows = rows
        self._keys = keys
        self._spread_by = spread_by
        self._partitions = shuffle_partitions(rows.sparkSession)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, key: str, *, spread_by: ColumnOrName
    ) -> SkewJoiner:
        """Create a joiner from a precomputed ``count`` per ``key``, which avoids sampling."""
        joiner = cls(counts, key, spread_by=spread_by)
        threshold = counts.agg(F.sum("count") / (2 * joiner._partitions)).scalar()
        is_hot = col("count") >= greatest(
            threshold, lit(MIN_SAMPLED_ROWS / SAMPLE_FRACTION)
        )
        joiner.hot_values = {key: [row[key] for row in counts.filter(is_hot).collect()]}
        return joiner

    @cached_property
    def hot_values(self) -> dict[str, list]:
        """The values of each key, including null, that would each fill half a shuffle partition.

        They are estimated from one sample, which only decides what to salt and can't affect
        results. A key has at most twice as many hot values as partitions, and all are kept.
        """
        counted_key = coalesce(*(when(grouping(key) == 0, key) for key in self._keys))
        counts = (
            self._rows.select(*self._keys)
            .sample(SAMPLE_FRACTION, seed=0)
            .groupingSets([[], *([key] for key in self._keys)], *self._keys)
            .agg(counted_key.alias("counted_key"), F.count("*").alias("sampled"))
            .orderBy(desc("sampled"))
            .take(1 + 2 * self._partitions * len(self._keys))
        )
        sample_size = max((row.sampled for row in counts), default=0)
        threshold = max(MIN_SAMPLED_ROWS, sample_size / (2 * self._partitions))
        hot_rows = [row for row in counts if row.sampled >= threshold]
        return {
            key: [row[key] for row in hot_rows if row.counted_key == key]
            for key in self._keys
        }

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join the table's rows, or rows derived from them, to a lookup with few rows per key.

        If either side is small enough, Spark broadcasts it and skew is harmless. Otherwise each
        hot key is salted across many tasks, and its lookup rows are replicated for every salt.
        ``how`` is inner, left, left_semi or left_anti, and ``also_on`` lists additional join keys.
        """
        if fits_broadcast(lookup) or fits_broadcast(facts) or not self.hot_values[key]:
            return facts.join(lookup, [key, *also_on], how)
        is_hot = col(key).isin(self.hot_values[key])
        num_salts = self._partitions * SALTS_PER_PARTITION
        fact_salt = when(
            is_hot | isnull(key), pmod(F.hash(self._spread_by), lit(num_salts))
        )
        lookup_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
        return (
            facts.withColumn("_salt", fact_salt.otherwise(0))
            .join(
                lookup.withColumn("_salt", explode(lookup_salts)),
                [key, *also_on, "_salt"],
                how,
            )
            .drop("_salt")
        )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Join ``facts`` to a lookup table, salting hot keys if needed; see ``SkewJoiner``."""
    return SkewJoiner(facts, key, spread_by=spread_by).join(facts, lookup, key, how)


def broadcast_if_tiny(rows: DataFrame) -> DataFrame:
    """Broadcast a DataFrame estimated at ``TINY_BYTES`` or less, even if auto-broadcast is off.

    Such a table (warehouses, for example) has few keys, which would limit a shuffle join to as
    many tasks.
    """
    return broadcast(rows) if estimated_bytes(rows) <= TINY_BYTES else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    renames = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def filter_by_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``target`` whose key occurs in ``batch``.

    A batch is usually far smaller than its target table. Spark then broadcasts its keys,
    and the table is scanned but never shuffled.
    """
    return target.join(batch.select(key).distinct(), key, "left_semi")


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate of a few narrow ranges covering all of the batch's ids, including null.

    The predicate is pushed down to the scan, which then skips most of a table sorted by that id.
    """
    bucket_exprs = [shiftright(key, bits) for bits in range(0, 64, 6)]
    counts = batch.agg(
        *(approx_count_distinct(expr, 0.1) for expr in bucket_exprs)
    ).first()
    finest_bucket = next(
        expr for expr, count in zip(bucket_exprs, counts) if count <= MAX_KEY_RANGES
    )
    ranges = batch.groupBy(finest_bucket).agg(F.min(key), F.max(key)).collect()
    predicates = (
        (
            f"`{key}` IS NULL"
            if low is None
            else f"(`{key}` >= {low} AND `{key}` <= {high})"
        )
        for _, low, high in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
