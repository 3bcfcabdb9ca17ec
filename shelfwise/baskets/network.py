"""Co-purchase graph analysis: nodes are products and edges connect products that share a basket."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from shelfwise.baskets.contents import (
    sum_pair_frequencies,
    build_baskets,
    count_cooccurrences,
)
from shelfwise.operators.graphs import connected_components, weighted_pagerank
from shelfwise.operators.groups import PAIR_COLUMNS, ItemGroups, symmetrize_pairs
from shelfwise.operators.joins import lookup_join
from shelfwise.runtime.scratch import materialize


def product_families(
    order_items: DataFrame,
    products: DataFrame,
    min_baskets: int = 3,
    min_similarity: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and their
    Jaccard similarity is at least ``min_similarity``. A family's id is its lowest product id.
    """
    intersection_size = col("basket_count")
    union_size = col("baskets_a") + col("baskets_b") - intersection_size
    edges = materialize(
        count_cooccurrences(
            build_baskets(order_items, products).distinct().stored(), min_baskets
        )
        .filter(
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        .select(*PAIR_COLUMNS)
    )
    degrees = (
        edges.select(explode(array(*PAIR_COLUMNS)).alias("product_id"))
        .groupBy("product_id")
        .agg(count("*").alias("link_count"))
    )
    components = connected_components(edges, *PAIR_COLUMNS).toDF(
        "product_id", "family_id"
    )
    family_sizes = components.groupBy("family_id").agg(count("*").alias("family_size"))
    families = lookup_join(
        components, family_sizes, "family_id", spread_by="product_id"
    )
    return products.join(
        families.join(degrees, "product_id"), "product_id", "left"
    ).select(
        "product_id",
        coalesce("family_id", "product_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
        coalesce("link_count", lit(0)).alias("link_count"),
    )


def product_centrality(
    order_items: DataFrame,
    products: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank for co-purchased products, weighted by the number of shared baskets.

    Only small baskets are expanded into edges. Each large basket is passed as a single clique.
    """
    baskets = build_baskets(order_items, products).distinct()
    cliques = None
    if baskets.large is not None:
        baskets = ItemGroups(
            baskets.small, materialize(baskets.large.filter(col("size") > 1))
        )
        cliques = baskets.large.select("group", "item").toDF("clique", "node")
    weights = sum_pair_frequencies(ItemGroups(baskets.small).pairs()).toDF(
        *PAIR_COLUMNS, "weight"
    )
    edges = materialize(symmetrize_pairs(weights, "node", "neighbour"))
    ranks = weighted_pagerank(edges, iterations, damping, cliques).withColumnRenamed(
        "node", "item"
    )
    degrees = baskets.partner_counts(
        edges.select("node", "neighbour").toDF("item", "partner")
    )
    return degrees.join(ranks, "item").toDF(
        "product_id", "partner_count", "total_weight", "score"
    )
