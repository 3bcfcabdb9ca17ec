"""Build baskets as groups of product ids and compute the counts shared by several analyses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from shelfwise.operators.groups import PAIR_COLUMNS, ItemGroups, join_item_attributes
from shelfwise.operators.order_lines import join_order_lines


def get_basket_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the order lines with a non-null order id and a product in the catalogue."""
    return join_order_lines(
        _drop_null_order_ids(order_items), products=products.select("product_id")
    )


def build_baskets(order_items: DataFrame, products: DataFrame) -> ItemGroups:
    """Group catalogue products by order, with one occurrence per order line."""
    basket_lines = get_basket_lines(order_items, products)
    source_lines = _drop_null_order_ids(order_items)
    return ItemGroups.gather(
        basket_lines,
        "order_id",
        "product_id",
        spread_by="order_item_id",
        drawn_from=source_lines,
    )


def build_lazy_baskets(order_items: DataFrame, products: DataFrame) -> ItemGroups:
    """Build baskets for a single pass without materializing them, so they can back a view.

    Small baskets retain unknown products, which the caller must drop when joining the pairs to the
    catalogue. This avoids a shuffle by product, which would also split orders across partitions.
    """
    lines = _drop_null_order_ids(order_items)
    baskets = ItemGroups.deferred(lines, "order_id", "product_id", drawn_from=lines)
    product_ids = products.select(col("product_id").alias("item"))
    return replace(baskets, large=baskets.large.join(product_ids, "item", "left_semi"))


def sum_pair_frequencies(pairs: DataFrame) -> DataFrame:
    """Sum the pair counts from ``ItemGroups`` across all baskets."""
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.sum("copies").alias("frequency"))


def count_cooccurrences(basket_sets: ItemGroups, min_baskets: int) -> DataFrame:
    """Count pairs found in at least ``min_baskets`` baskets. Items must be distinct per basket.

    ``basket_count`` counts baskets containing both products; ``baskets_a`` and ``baskets_b`` count
    those containing the first and the second product, respectively.
    """
    members = basket_sets.members()
    item_counts = members.groupBy("item").agg(count("*").alias("baskets"))
    pairs = sum_pair_frequencies(basket_sets.recurring_pairs(min_baskets)).toDF(
        *PAIR_COLUMNS, "basket_count"
    )
    return join_item_attributes(
        pairs.filter(col("basket_count") >= min_baskets), item_counts, members
    )


def _drop_null_order_ids(order_items: DataFrame) -> DataFrame:
    return order_items.filter(isnotnull("order_id"))
