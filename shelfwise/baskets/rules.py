"""Association rules and frequent itemsets. Each product is counted once per basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from shelfwise.baskets.contents import build_baskets, count_cooccurrences
from shelfwise.operators.groups import PAIR_COLUMNS, ItemGroups, symmetrize_pairs
from shelfwise.operators.joins import SkewJoiner, union_all
from shelfwise.runtime.scratch import materialize


def basket_association_rules(
    order_items: DataFrame, products: DataFrame, min_baskets: int = 5
) -> DataFrame:
    """Compute support, confidence and lift for pairs in at least ``min_baskets`` baskets.

    Each pair yields a rule in both directions. A lift near 1 means that the products' individual
    popularity explains their co-occurrence.
    """
    baskets = build_baskets(order_items, products).distinct().stored()
    total_baskets = baskets.count()
    pair_count = col("basket_count")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    is_ascending = col("antecedent_id") < col("consequent_id")
    pairs = count_cooccurrences(baskets, min_baskets)
    return symmetrize_pairs(pairs, "antecedent_id", "consequent_id").select(
        "antecedent_id",
        "consequent_id",
        pair_count,
        (pair_count / total_baskets).alias("support"),
        (pair_count / when(is_ascending, count_a).otherwise(count_b)).alias(
            "confidence"
        ),
        (pair_count * float(total_baskets) / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def frequent_bundles(
    order_items: DataFrame,
    products: DataFrame,
    min_baskets: int = 10,
    max_size: int = 4,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` products in at least ``min_baskets`` baskets.

    As in Apriori, itemsets grow by one product per pass, starting from frequent single products.
    Two frequent itemsets in a basket that differ only in their last product form a candidate, so
    cost scales with the frequent itemsets rather than all subsets of a basket. Unlike FP-growth,
    the search stops at ``max_size``: ten identical wholesale orders would otherwise make all their
    subsets frequent.
    """
    product_columns = [f"product_{position}" for position in range(1, max_size + 1)]
    baskets = _drop_infrequent_items(
        build_baskets(order_items, products).distinct(), min_baskets
    )
    levels = []
    for size in range(2, max_size + 1):
        baskets = baskets.stored()
        itemset_columns = [*baskets.within, *PAIR_COLUMNS]
        candidates = baskets.recurring_pairs(min_baskets)
        counts = candidates.groupBy(*itemset_columns).count()
        frequent_itemsets = materialize(counts.filter(col("count") >= min_baskets))

        null_padding = (lit(None).cast("long") for _ in product_columns[size:])
        padded = frequent_itemsets.select(
            *itemset_columns, *null_padding, lit(size), "count"
        )
        levels.append(padded.toDF(*product_columns, "bundle_size", "basket_count"))

        if size < max_size:
            prefix_columns = product_columns[: size - 1]
            frequent_rows = _filter_frequent_candidates(
                candidates, frequent_itemsets, itemset_columns
            )
            members = frequent_rows.withColumnsRenamed(
                {"item_a": prefix_columns[-1], "item_b": "item"}
            )
            baskets = baskets.regroup(members, within=prefix_columns).with_pairs()
    return union_all(levels)


def _drop_infrequent_items(basket_sets: ItemGroups, min_baskets: int) -> ItemGroups:
    basket_sets = basket_sets.with_pairs().stored()
    members = basket_sets.members()
    frequent_items = materialize(
        members.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    return basket_sets.regroup(
        _filter_frequent_candidates(members, frequent_items, ["item"])
    ).with_pairs()


def _filter_frequent_candidates(
    candidates: DataFrame, frequent_itemsets: DataFrame, itemset_columns: list[str]
) -> DataFrame:
    """Semi-join candidates to frequent itemsets. A hash collision only keeps an extra candidate."""
    itemset_hash = xxhash64(*itemset_columns).alias("digest")
    counts = frequent_itemsets.select(itemset_hash, "count")
    skew_joiner = SkewJoiner.from_counts(counts, "digest", spread_by="group")
    return skew_joiner.join(
        candidates.select("*", itemset_hash), counts, "digest", "left_semi"
    )
