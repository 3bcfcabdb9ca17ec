"""Find products with similar buyer sets using locality-sensitive hashing (LSH).

In each band, a hash randomly permutes the customers, and a product is bucketed by its min-hash and
max-hash buyers. Two products with Jaccard similarity J land in the same bucket with probability
about J squared. Pairs that share at least two buckets are then compared exactly.

Accounts that have bought nearly everything create hot buckets shared by most products. These
buckets are not expanded into pairs. Their products go through an exact search on their rarest
buyers instead (prefix filtering; Xiao et al., 2008). This excludes no customers and loses no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
    xxhash64,
)

from shelfwise.functions.codes import is_non_cancelled_order
from shelfwise.operators.groups import PAIR_COLUMNS, ItemGroups, join_item_attributes
from shelfwise.operators.joins import SkewJoiner, lookup_join
from shelfwise.operators.order_lines import join_order_lines
from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.session import target_file_count

MIN_BUYERS = 5
MIN_SIMILARITY = 0.3
# These settings give 99% recall at the similarity threshold, and higher recall above it.
BANDS = 96
MIN_MATCHING_BANDS = 2
# A bucket with more products than this is treated as hot.
MAX_PICKS = 24
# Small enough that codegen still compiles an aggregate over these bands into a single function.
BANDS_PER_PART = 16


def find_similar_products(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Find nearly all pairs whose buyer sets have Jaccard similarity of at least ``MIN_SIMILARITY``.

    Reported similarities are exact. Products with fewer than ``MIN_BUYERS`` buyers are excluded.
    """
    lines = join_order_lines(
        order_items,
        orders.filter(is_non_cancelled_order())
        .select("order_id", "customer_id")
        .dropna(),
        products.select("product_id"),
    )
    # Co-locate each product's buyers so its bands are aggregated map-side, before any shuffle.
    purchases = materialize(
        lines.select(col("product_id").alias("item"), "customer_id")
        .distinct()
        .repartitionByRange(target_file_count(order_items), "item", "customer_id")
    )
    candidates = materialize(generate_candidate_pairs(purchases))

    a_is_smaller = col("buyers_a") <= col("buyers_b")
    product_a, product_b = map(col, PAIR_COLUMNS)
    overlap = count("*")
    keyed_by_smaller = candidates.withColumn(
        "item", when(a_is_smaller, product_a).otherwise(product_b)
    )
    return (
        lookup_join(purchases, keyed_by_smaller, "item", spread_by="customer_id")
        .withColumn("item", when(a_is_smaller, product_b).otherwise(product_a))
        .join(purchases, ["item", "customer_id"], "left_semi")
        .groupBy(
            product_a.alias("product_a"),
            product_b.alias("product_b"),
            "buyers_a",
            "buyers_b",
        )
        .agg(
            (overlap / (col("buyers_a") + col("buyers_b") - overlap)).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= MIN_SIMILARITY)
    )


def generate_candidate_pairs(purchases: DataFrame) -> DataFrame:
    """Generate candidate pairs from distinct (``item``, ``customer_id``) rows.

    Each non-hot bucket contributes fewer than ``MAX_PICKS`` candidates per product.
    """
    signatures = materialize(_compute_signatures(purchases))
    buyer_counts = signatures.filter(col("part") == 1).select("item", "buyers")
    item_buckets = materialize(
        signatures.select("item", explode("couples").alias("group")).distinct()
    )
    hot_buckets = materialize(
        item_buckets.groupBy("group").count().filter(col("count") > MAX_PICKS)
    )
    skew_joiner = SkewJoiner.from_counts(hot_buckets, "group", spread_by="item")

    small_bucket_items = skew_joiner.join(
        item_buckets, hot_buckets, "group", "left_anti"
    )
    small_buckets = small_bucket_items.groupBy("group").agg(
        collect_list("item").alias("items")
    )
    match_counts = (
        ItemGroups(small_buckets).with_pairs().pairs().groupBy(*PAIR_COLUMNS).count()
    )
    candidates = match_counts.filter(col("count") >= MIN_MATCHING_BANDS).drop("count")
    if not hot_buckets.isEmpty():
        hot_bucket_items = skew_joiner.join(
            item_buckets, hot_buckets, "group", "left_semi"
        )
        fallback_items = materialize(
            buyer_counts.join(hot_bucket_items, "item", "left_semi")
        )
        fallback_purchases = lookup_join(
            purchases, fallback_items, "item", spread_by="customer_id"
        )
        candidates = candidates.union(
            _get_prefix_filter_candidates(fallback_purchases)
        ).distinct()
    size_columns = "buyers_a", "buyers_b"
    return join_item_attributes(candidates, buyer_counts, purchases).filter(
        least(*size_columns) / greatest(*size_columns) >= MIN_SIMILARITY
    )


def _get_prefix_filter_candidates(purchases: DataFrame) -> DataFrame:
    """Return a superset of the similar pairs among these products, using prefix filtering.

    With buyers ordered rarest first, two similar products must both have enough buyers from their
    first shared buyer onward to reach the required overlap. Accounts that buy everything therefore
    only pair products where they make up enough of the buyers for the products to be similar.
    """
    customer_counts = purchases.groupBy("customer_id").count()
    frequency_window = Window.partitionBy("item").orderBy(desc("count"), "customer_id")
    probe_prefixes = materialize(
        lookup_join(purchases, customer_counts, "customer_id", spread_by="item")
        .select(
            "customer_id",
            "item",
            "buyers",
            row_number().over(frequency_window).alias("left"),
        )
        .filter(col("left") / col("buyers") >= MIN_SIMILARITY)
    )

    def meets_min_similarity(overlap: Column, total_size: Column) -> Column:
        return overlap / (total_size - overlap) >= MIN_SIMILARITY

    index_prefixes = probe_prefixes.filter(
        meets_min_similarity(col("left"), 2 * col("buyers"))
    )
    other_prefixes = index_prefixes.toDF(
        "customer_id", "other", "other_buyers", "other_left"
    )
    max_overlap = least("left", "other_left")
    total_size = col("buyers") + col("other_buyers")
    return (
        lookup_join(probe_prefixes, other_prefixes, "customer_id", spread_by="item")
        .filter(array("other_buyers", "other") < array("buyers", "item"))
        .filter(meets_min_similarity(max_overlap, total_size))
        .select(least("item", "other"), greatest("item", "other"))
    )


def _compute_signatures(purchases: DataFrame) -> DataFrame:
    """Compute the buyer count and bucket keys (``couples``) per product and ``part`` of bands."""
    parts = sequence(lit(1), lit(BANDS // BANDS_PER_PART))
    seed = col("seed")
    band_hashes = {
        f"draw_{band}": xxhash64(seed.bitwiseXOR(band))
        for band in range(BANDS_PER_PART)
    }

    def build_bucket_key(hash_column: str) -> Column:
        return min_by("buyer", hash_column).bitwiseXOR(max_by("buyer", hash_column))

    return (
        purchases.select("item", xxhash64("customer_id").alias("buyer"))
        .withColumn("part", explode(parts))
        .withColumn("seed", xxhash64("buyer", "part"))
        .withColumns(band_hashes)
        .groupBy("item", "part")
        .agg(
            count("*").alias("buyers"),
            array(*map(build_bucket_key, band_hashes)).alias("couples"),
        )
        .filter(col("buyers") >= MIN_BUYERS)
    )
