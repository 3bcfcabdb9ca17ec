"""Product affinity: how often two products are bought together.

``frequency`` counts pairs of order lines: an order with m lines of one product and n of another
contributes m * n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    row_number,
)

from shelfwise.baskets.contents import (
    build_lazy_baskets,
    sum_pair_frequencies,
    build_baskets,
)
from shelfwise.baskets.top_pairs import get_top_pair_candidates
from shelfwise.operators.groups import (
    PAIR_COLUMNS,
    ItemGroups,
    symmetrize_pairs,
    join_item_attributes,
)
from shelfwise.operators.joins import SkewJoiner, lookup_join
from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.sizing import bounded_tasks


def basket_affinity(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each pair's names and frequency, lower id first. Same-name products stay separate."""
    pairs = sum_pair_frequencies(build_lazy_baskets(order_items, products).pairs())
    # An order line counts once for each catalogue row of its product.
    listing_count = count("*").over(Window.partitionBy("product_id"))
    valid_products = products.filter(isnotnull("product_id"))
    names = valid_products.select("product_id", "product_name", listing_count).toDF(
        "item", "name", "listings"
    )
    named_pairs = join_item_attributes(
        pairs, names, order_items.withColumnRenamed("product_id", "item")
    )
    frequency = col("frequency") * col("listings_a") * col("listings_b")
    return named_pairs.select("name_a", "name_b", frequency.alias("frequency"))


def most_frequent(affinity: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of ``basket_affinity`` by frequency, breaking ties by name."""
    return affinity.orderBy(desc("frequency"), "name_a", "name_b").limit(n)


def top_basket_pairs(
    order_items: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent pairs with their product names.

    Small baskets need only one aggregation and a top-n. Large baskets justify extra passes to
    prune most products before generating pairs.
    """
    baskets = build_baskets(order_items, products)
    pairs = (
        sum_pair_frequencies(baskets.pairs())
        if baskets.large is None
        else get_top_pair_candidates(baskets, n)
    )
    return most_frequent(_add_product_names(pairs, order_items, products), n)


def cross_sell_partners(
    order_items: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return each product's ``n`` most frequent partners, breaking ties by lower id.

    A partner that co-occurs with a product only in one large basket can reach its top ``n`` only
    by ranking near the top of that basket by line count, so only those top items are paired.
    """
    names = products.select("product_id", "product_name").toDF(
        "partner_id", "partner_name"
    )
    partner_lines = order_items.withColumnRenamed("product_id", "partner_id")
    with bounded_tasks(order_items):
        skew_joiner = SkewJoiner(partner_lines, "partner_id", spread_by="product_id")
        top_partners = _get_top_partners(build_baskets(order_items, products), n)
        named_partners = materialize(
            skew_joiner.join(top_partners, names, "partner_id")
        )
    return named_partners.select(
        "product_id", "partner_rank", "partner_id", "partner_name", "frequency"
    )


def _get_top_partners(baskets: ItemGroups, n: int) -> DataFrame:
    top_item_pairs = None
    if baskets.large is not None:
        baskets = baskets.stored()
        top_item_pairs = _get_pairs_with_top_items(baskets.large, n + 1)
    pairs = sum_pair_frequencies(baskets.recurring_pairs(2, also=top_item_pairs))

    rank_window = Window.partitionBy("product_id").orderBy(
        desc("frequency"), "partner_id"
    )
    return (
        symmetrize_pairs(pairs, "product_id", "partner_id")
        .withColumn("partner_rank", row_number().over(rank_window))
        .filter(col("partner_rank") <= n)
    )


def _get_pairs_with_top_items(large_baskets: DataFrame, n: int) -> DataFrame:
    rank_window = Window.partitionBy("group").orderBy(desc("copies"), "item")
    top_items = (
        large_baskets.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .select("group", col("item").alias("leader"))
    )
    return (
        lookup_join(large_baskets, top_items, "group", spread_by="item")
        .filter(col("item") != col("leader"))
        .select(least("item", "leader"), greatest("item", "leader"))
        .toDF(*PAIR_COLUMNS)
    )


def _add_product_names(
    pairs: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    names = products.select("product_id", "product_name").toDF("item", "name")
    lines = order_items.withColumnRenamed("product_id", "item")
    return join_item_attributes(pairs, names, lines).select(
        "name_a", "name_b", "frequency"
    )
