"""Test skew handling for very large baskets and hot warehouse/product keys."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, explode, lit, sequence, when

from shelfwise.baskets import similarity
from shelfwise.baskets.contents import build_baskets
from shelfwise.baskets.top_pairs import approx_top_pairs, filter_by_heavy_counters
from shelfwise.catalog import discover_queries
from shelfwise.operators import graphs, groups
from shelfwise.schema import LEDGER, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    operator_row_counts,
    settings,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "name",
    [
        "basket_affinity",
        "top_basket_pairs",
        "cross_sell_partners",
        "basket_association_rules",
        "frequent_bundles",
        "product_families",
        "product_centrality",
        "refresh_basket_affinity",
    ],
)
def test_large_basket_path_matches_reference_sql(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(groups, "BLOCK_SIZE", 3)
    data_dir = str(data_root / "sf0.001")
    assert_matches_reference_sql(
        discover_queries()[name](spark, data_dir), name, data_dir
    )


def test_large_catalogue_centrality_joins_adjacency_lists_not_edges(
    spark, data_root, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(graphs, "LINKS_PER_LIST", 20)
    data_dir = str(data_root / "sf0.001")
    ranks_df = discover_queries()["product_centrality"](spark, data_dir)
    assert_matches_reference_sql(ranks_df, "product_centrality", data_dir)
    degrees = [row.partner_count for row in ranks_df.collect()]
    join_row_counts = operator_row_counts(
        ranks_df, "ShuffledHashJoin"
    ) + operator_row_counts(ranks_df, "SortMergeJoin")
    assert len(degrees) < max(join_row_counts) < sum(degrees) / 5


def test_similarity_includes_customers_who_buy_every_product(spark, tmp_path):
    product_ids = range(2 * groups.BLOCK_SIZE)
    buyers_by_product = {
        product: [-1, -2, *range(3 * product, 3 * product + 3)]
        for product in product_ids
    }
    buyers_by_product[1][-1] = buyers_by_product[0][-1]
    purchases = [
        (product, buyer)
        for product, buyers in buyers_by_product.items()
        for buyer in buyers
    ]
    rows = [
        {
            "order_id": n,
            "order_item_id": n,
            "product_id": item,
            "customer_id": buyer,
            "status": "NEW",
        }
        for n, (item, buyer) in enumerate(purchases)
    ]
    catalogue = [{"product_id": product} for product in product_ids]
    data_dir = write_tables(
        tmp_path, {PRODUCTS: catalogue, ORDERS: rows, ORDER_ITEMS: rows}
    )
    similar_df = discover_queries()["approx_similar_products"](spark, data_dir)
    assert_rows(similar_df, f"product_a,product_b,similarity\n0,1,{3 / 7}")


@pytest.mark.parametrize("accounts", [3, 10, 50])
def test_candidate_count_stays_bounded_when_customers_buy_every_product(
    spark, accounts
):
    """Jaccard similarity is 1/5, except for 50 pairs with identical buyers (products 0-99)."""
    num_products, item = 1500, col("id")
    first_buyer = when(item < 100, item - item % 2).otherwise(item) * 2 * accounts
    shared_buyers = lit([*range(-accounts, 0)])
    item_buyers = sequence(first_buyer, first_buyer + 2 * accounts - 1)
    purchases_df = spark.range(num_products).select(
        item, explode(concat(shared_buyers, item_buyers))
    )
    candidates_df = similarity.generate_candidate_pairs(
        purchases_df.toDF("item", "customer_id")
    )
    pairs = set(collect_tuples(candidates_df.select(*groups.PAIR_COLUMNS)))
    assert pairs >= {(n, n + 1) for n in range(0, 100, 2)} and len(pairs) < num_products


def test_fallback_candidate_search_finds_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_PICKS", 0)
    rng = random.Random(5)
    buyer_sets = [set(rng.sample(range(40), rng.randrange(5, 14))) for _ in range(200)]
    rows = [(item, buyer) for item, buyers in enumerate(buyer_sets) for buyer in buyers]
    candidates_df = similarity.generate_candidate_pairs(
        spark.createDataFrame(rows, ["item", "customer_id"])
    )
    all_pairs = combinations(enumerate(buyer_sets), 2)
    similar_pairs = {
        (a, b) for (a, x), (b, y) in all_pairs if len(x & y) / len(x | y) >= 0.3
    }
    assert (
        set(collect_tuples(candidates_df.select(*groups.PAIR_COLUMNS))) >= similar_pairs
        and len(similar_pairs) > 100
    )


def test_top_pairs_need_few_exact_counts_for_near_uniform_sales(make):
    rng, product_ids = random.Random(6), range(1000)
    baskets = [rng.sample(product_ids, 4) for _ in range(15_000)]
    baskets += [[900 + n, 950 + n] for n in range(20) for _ in range(11 + n % 3)]
    entries = enumerate(
        (order, item) for order, items in enumerate(baskets) for item in items
    )
    order_items_df = make(
        ORDER_ITEMS, (dict(zip(ORDER_ITEMS.columns, (n, *line))) for n, line in entries)
    )
    products_df = make(PRODUCTS, ({"product_id": product} for product in product_ids))
    exact_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )

    actual = {
        (a, b): frequency
        for a, b, frequency in approx_top_pairs(order_items_df, products_df).collect()
    }
    assert len(actual) == 100 and actual.items() <= exact_counts.items()
    assert actual.keys() >= {
        pair for pair, frequency in exact_counts.items() if frequency > 10
    }
    candidates_df = filter_by_heavy_counters(
        build_baskets(order_items_df, products_df), 11
    ).select(*groups.PAIR_COLUMNS)
    assert candidates_df.distinct().count() < len(exact_counts) / 20


@pytest.mark.parametrize("slices", [3, 64])
def test_stockout_episodes_for_hot_keys_merge_across_partitions(
    spark, tmp_path, slices
):
    rng = random.Random(slices)
    patterns = {
        1: lambda step: rng.choice([-2, -1, 0, 1, 2]),
        2: lambda step: 1 if step % 2 == 0 else -1,
        3: lambda step: 10_000 if step == 1500 else -1,
    }
    movements = [
        (key, change_fn(step))
        for key, change_fn in patterns.items()
        for step in range(2000)
    ]
    movements += [(rng.randrange(10, 500), rng.randint(-3, 3)) for _ in range(1000)]
    ledger_rows = [
        {
            "ledger_id": ledger_id,
            "warehouse_id": 1,
            "product_id": product,
            "quantity_change": change,
            "transaction_date": datetime(2023, 1, 1 + ledger_id // 900),
        }
        for ledger_id, (product, change) in enumerate(movements)
    ]
    data_dir = write_tables(tmp_path, {LEDGER: ledger_rows})
    with settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        episodes_df = discover_queries()["stockout_episodes"](spark, data_dir)
        assert (
            len(episodes_df.inputFiles()) > slices / 2
        ), "the busy positions were not sliced"
        assert_matches_reference_sql(episodes_df, "stockout_episodes", data_dir)
