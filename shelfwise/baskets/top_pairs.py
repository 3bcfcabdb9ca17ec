"""Find the most frequent pairs without counting every pair.

A few seed products are paired first. The frequency of their n-th best pair is a threshold that the
top n must reach. Products whose upper bound (``ceiling``) is below it are pruned before pairing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from shelfwise.baskets.contents import sum_pair_frequencies, build_baskets
from shelfwise.operators.groups import PAIR_COLUMNS, ItemGroups, symmetrize_pairs
from shelfwise.operators.joins import SkewJoiner, lookup_join
from shelfwise.runtime.scratch import materialize

MIN_SEED_PRODUCTS = 32
# Counters are sized to average this fraction of the threshold, so few reach it through collisions.
COUNTER_LOAD_FACTOR = 0.4


def get_top_pair_candidates(baskets: ItemGroups, n: int) -> DataFrame:
    """Return exact frequencies for a superset of the top ``n`` pairs, including all ties."""
    search = _TopPairsSearch(baskets, n)
    return sum_pair_frequencies(search.reaching(search.bar).pairs()).filter(
        col("frequency") >= search.bar
    )


def approx_top_pairs(
    order_items: DataFrame,
    products: DataFrame,
    n: int = 100,
    max_missed_frequency: int = 10,
) -> DataFrame:
    """Return the approximate top ``n`` product id pairs with their exact frequencies.

    Any more frequent pair that is missed has a frequency of at most ``max_missed_frequency``.

    Pairs are hashed into shared counters, which are summed across tasks. A counter is an upper
    bound on the frequency of each of its pairs, so only pairs whose counter reaches the threshold
    are counted individually. This limits aggregation state even when sales are uniform and the
    per-product upper bounds prune nothing.
    """
    search = _TopPairsSearch(build_baskets(order_items, products), n)
    threshold = max(search.bar, max_missed_frequency + 1)
    exact_counts = sum_pair_frequencies(
        filter_by_heavy_counters(
            search.reaching(threshold).with_pairs().stored(), threshold
        )
    )
    return (
        exact_counts.union(search.seed_pairs)
        .distinct()
        .orderBy(desc("frequency"), *PAIR_COLUMNS)
        .limit(n)
        .toDF("product_a", "product_b", "frequency")
    )


def filter_by_heavy_counters(baskets: ItemGroups, threshold: int) -> DataFrame:
    """Return the rows of ``baskets.pairs()`` whose hash counter reaches ``threshold``."""
    basket_sizes = baskets.small.select(size("items").cast("double").alias("lines"))
    if baskets.large is not None:
        basket_sizes = basket_sizes.union(
            baskets.large.groupBy("group").sum("copies").drop("group")
        )
    total_pairs = (
        basket_sizes.agg(F.sum(col("lines") * (col("lines") - 1) / 2)).first()[0] or 1
    )
    num_counters = lit(math.ceil(total_pairs / (COUNTER_LOAD_FACTOR * threshold)))
    pairs = baskets.pairs().withColumn(
        "counter", pmod(xxhash64(*PAIR_COLUMNS), num_counters)
    )
    counter_totals = pairs.groupBy("counter").agg(F.sum("copies").alias("count"))
    heavy_counters = materialize(counter_totals.filter(col("count") >= threshold))
    skew_joiner = SkewJoiner.from_counts(heavy_counters, "counter", spread_by="group")
    return skew_joiner.join(pairs, heavy_counters, "counter", "left_semi")


class _TopPairsSearch:
    """Search state: materialized baskets, top ``n`` ``seed_pairs`` and their threshold, ``bar``."""

    def __init__(self, baskets: ItemGroups, n: int) -> None:
        self._baskets = baskets.with_pairs().stored()
        self._ceilings = materialize(_ceilings(self._baskets))
        ranked_items = self._ceilings.orderBy(desc("ceiling"), "item")
        seeds = {row.item for row in ranked_items.take(max(n + 1, MIN_SEED_PRODUCTS))}
        members = self._baskets.members().filter(
            col("item").isin(seeds | self._paired_items(n))
        )
        pairs = sum_pair_frequencies(self._baskets.regroup(members).pairs())
        top_pairs = pairs.orderBy(desc("frequency"), *PAIR_COLUMNS).limit(n).toArrow()
        self.seed_pairs = members.sparkSession.createDataFrame(top_pairs)
        self.bar = min(top_pairs["frequency"].to_pylist()) if len(top_pairs) == n else 1

    def reaching(self, threshold: int) -> ItemGroups:
        """Return the baskets without products whose upper bound is below ``threshold``."""
        eligible_items = self._ceilings.filter(col("ceiling") >= threshold)
        eligible_members = lookup_join(
            self._baskets.members(),
            eligible_items,
            "item",
            "left_semi",
            spread_by="group",
        )
        return self._baskets.regroup(eligible_members)

    def _paired_items(self, n: int) -> set[int]:
        """Return the products of any ``n`` distinct pairs, so the seeds yield at least as many."""
        neighbours = self._baskets.small.select(
            array_distinct("items").alias("items")
        ).select(get("items", 0).alias("item_a"), explode("items").alias("item_b"))
        if (large_baskets := self._baskets.large) is not None:
            first_items = large_baskets.groupBy("group").agg(
                F.min("item").alias("first")
            )
            with_first_item = lookup_join(
                large_baskets, first_items, "group", spread_by="item"
            )
            neighbours = neighbours.union(with_first_item.select("first", "item"))
        pairs = neighbours.filter(col("item_a") != col("item_b"))
        min_partners = (
            symmetrize_pairs(pairs, "item", "partner")
            .groupBy("item")
            .agg(F.min("partner"))
        )
        return {
            item for pair in min_partners.orderBy("item").take(2 * n) for item in pair
        }


def _ceilings(baskets: ItemGroups) -> DataFrame:
    """Compute an upper bound on pair frequency for each product.

    Each of its lines pairs with a given partner at most as many times as the basket's most
    repeated product occurs.
    """
    items = col("items")
    distinct_items = array_distinct("items")
    item_counts = transform(
        distinct_items, lambda item: size(items) - size(array_remove(items, item))
    )
    max_count = when(
        size(distinct_items) < size(items), array_max(item_counts)
    ).otherwise(1)
    contributions = baskets.small.withColumn("share", max_count).select(
        explode(items).alias("item"), "share"
    )
    if baskets.large is not None:
        large_max_counts = baskets.large.groupBy("group").agg(
            F.max("copies").alias("most")
        )
        large_items = lookup_join(
            baskets.large, large_max_counts, "group", spread_by="item"
        )
        contributions = contributions.union(
            large_items.select("item", col("copies") * col("most"))
        )
    return contributions.groupBy("item").agg(F.sum("share").alias("ceiling"))
