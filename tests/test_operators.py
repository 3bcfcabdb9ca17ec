"""Test the distributed operators against plain windows, joins and brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    ntile,
    rank,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from shelfwise.operators import groups, queues
from shelfwise.operators.graphs import connected_components, weighted_pagerank
from shelfwise.operators.groups import (
    PAIR_COLUMNS,
    ItemGroups,
    generate_incremental_pairs,
)
from shelfwise.operators.joins import (
    SkewJoiner,
    broadcast_if_tiny,
    lookup_join,
    build_key_range_filter,
)
from shelfwise.operators.ranking import (
    assign_identity,
    ntile_start,
    with_earlier,
    with_ranking_stats,
    with_ntiles,
)
from shelfwise.operators.repeats import find_duplicate_candidates
from tests.support import (
    assert_same_rows,
    operator_row_counts,
    settings,
    collect_tuples,
)

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 7 and a third have a null key."""
    row_id = col("id")
    return spark.range(30_000).withColumn(
        "key", when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    )


def test_identity_is_consecutive_across_partitions(spark):
    df = spark.range(20_000).withColumn("day", when(col("id") % 3 > 0, col("id") % 11))
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = collect_tuples(
            assign_identity(df.repartition(5), "n", ["day", "id"], start=100)
        )
    expected_df = df.withColumn(
        "n", row_number().over(Window.orderBy("day", "id")) + 99
    )
    assert_same_rows(actual, collect_tuples(expected_df))


def test_ntile_start_matches_ntile_for_small_row_counts(spark):
    positions_df = spark.range(1, 41).select(
        "id", explode(sequence(lit(0), col("id") - 1))
    )
    window = Window.partitionBy("id").orderBy("col")
    boundary_flags = (
        (col("col") >= ntile_start(n, col("id"), 4)).cast("int") for n in range(1, 5)
    )
    matches_ntile = sum(boundary_flags) == ntile(4).over(window)
    assert collect_tuples(positions_df.select(matches_ntile).distinct()) == [(True,)]


def test_with_ntiles_matches_ntile_with_ties_nulls_and_excluded_rows(spark):
    row_id = col("id")
    row_counts = (0, 1, 3, 6, 5003)
    df = spark.range(5003).withColumn("x", when(row_id % 3 > 0, F.hash(row_id) % 4))
    orderings = {
        f"of_{size}": when(row_id < size, struct("x", row_id)) for size in row_counts
    }
    expected_cols = (
        when(
            row_id < size,
            ntile(4).over(Window.partitionBy(row_id < size).orderBy("x", row_id)),
        )
        for size in row_counts
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_same_rows(
            collect_tuples(with_ntiles(df, orderings, 4)),
            collect_tuples(df.select("*", *expected_cols)),
        )


@pytest.mark.parametrize(("combine", "start"), [(F.sum, 0), (F.max, None)])
def test_preceding_row_aggregates_match_plain_window(skewed_facts, combine, start):
    row_id = col("id")
    value = when(col("id") % 7 > 0, F.hash("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(row_id)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_earlier(
        skewed_facts,
        {"total": value},
        within=["key"],
        order_by=[row_id],
        period=when(row_id >= 500, floor(row_id / 500)),
        combine=combine,
    )
    expected_df = skewed_facts.select(
        "*", coalesce(combine(value).over(preceding_window), lit(start))
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_fifo_allocation_matches_sequential_simulation(spark, monkeypatch):
    monkeypatch.setattr(queues, "CHUNK_SIZE", 5)
    rng, requests, expected = random.Random(4), [], []
    for queue, length in enumerate([1, 5, 6, 300, 300]):
        expired = offered = next_available = 0
        for turn in range(length):
            offered += rng.choice([0, 0, 0, 1, 5])
            expired = min(offered, expired + rng.choice([0, 0, 0, 4]))
            next_available = max(next_available, expired)
            requests.append((queue, turn, expired, offered))
            expected.append(
                (queue, turn, next_available if next_available < offered else None)
            )
            next_available += next_available < offered
    requests_df = spark.createDataFrame(
        requests, ["queue", "turn", "expired", "offered"]
    )
    assert_same_rows(collect_tuples(queues.allocate_fifo(requests_df)), expected)


def test_key_range_filter_keeps_all_keys_with_few_false_positives(spark):
    keys = [None, -(2**63), -5, 2**63 - 1, *range(70_000, 71_000, 3)]
    batch_df = spark.createDataFrame([(key,) for key in keys], "id long")
    filtered_df = (
        spark.range(10**5)
        .union(batch_df)
        .filter(build_key_range_filter(batch_df, "id"))
    )
    matched_keys = {row.id for row in filtered_df.collect()}
    assert matched_keys >= set(keys) and len(matched_keys) < 1010
    assert batch_df.filter(build_key_range_filter(batch_df.limit(0), "id")).isEmpty()


def test_detects_all_hot_values_with_many_shuffle_partitions(spark):
    facts_df = spark.range(1_500_000).withColumn("key", col("id") % 400)
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert len(SkewJoiner(facts_df, "key", spread_by="id").hot_values["key"]) == 400


def test_ranking_stats_match_plain_windows(spark):
    row_id = col("id")
    amount = when(row_id % 3 == 0, 100).when(
        row_id % 50 != 1, F.hash(row_id) % 90_000 / 100
    )
    shop = when(row_id % 4 > 0, row_id % 2).alias("shop")
    df = spark.range(5000).select(row_id, shop, amount.cast("decimal(18,2)").alias("x"))
    descending_window = Window.partitionBy("shop").orderBy(desc("x"))
    expected_df = df.select(
        row_id,
        F.sum("x").over(descending_window),
        F.sum("x").over(Window.partitionBy("shop")),
        rank().over(descending_window),
    )
    actual_df = with_ranking_stats(df, "x", spread_by="id", within=["shop"])
    assert_same_rows(
        collect_tuples(
            actual_df.select(row_id, "running_total", "grand_total", "rank")
        ),
        collect_tuples(expected_df),
    )


def test_detects_hot_values_per_join_key(skewed_facts):
    hot_values = SkewJoiner(skewed_facts, "key", "id", spread_by="id").hot_values
    assert set(hot_values["key"]) == {7, None} and hot_values["id"] == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(
    spark, skewed_facts, no_broadcasts, capsys, how
):
    lookup_df = spark.range(1, 90_000, 2).select(
        col("id").alias("key"), F.hash("id").alias("value")
    )
    expected_df = skewed_facts.join(lookup_df, "key", how)
    salted_df = lookup_join(skewed_facts, lookup_df, "key", how, spread_by="id")
    salted_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert_same_rows(
        collect_tuples(salted_df.select(*expected_df.columns)),
        collect_tuples(expected_df),
    )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed_facts, no_broadcasts):
    lookup_df = spark.range(30_000).select(
        col("id").alias("key"), F.hash("id").alias("value")
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        joined_df = lookup_join(skewed_facts, lookup_df, "key", "left", spread_by="id")
        partition_sizes = Counter(
            collect_tuples(joined_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 30_000 / 6


def test_only_tiny_tables_get_broadcast_hint(spark):
    tiny_df = spark.range(100)
    large_df = spark.range(1_000_000)
    assert (
        broadcast_if_tiny(tiny_df) is not tiny_df
        and broadcast_if_tiny(large_df) is large_df
    )


def test_duplicate_candidates_include_all_duplicates_with_few_false_positives(spark):
    extra_ids = [-1, 63, 64, 2**62, 2**62, None]
    ids_df = spark.range(-50_000, 50_000).union(
        spark.range(1).select(explode(lit(extra_ids)))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        candidate_counts = Counter(
            row.id for row in find_duplicate_candidates(ids_df, "id").collect()
        )
    assert [candidate_counts[value] for value in extra_ids] == [2, 2, 2, 2, 2, 1]
    assert len(candidate_counts) < 200


@pytest.fixture
def mixed_groups(spark, monkeypatch):
    """Return groups smaller and larger than a reduced block size, as lists and ``ItemGroups``."""
    monkeypatch.setattr(groups, "BLOCK_SIZE", 8)
    rng = random.Random(3)
    sizes = [*rng.choices(range(1, 9), k=60), 9, 12, 12, 20, 40, 200]
    item_lists = [rng.choices(range(60), k=size) for size in sizes] + [[5] * 30]
    entries = [
        (group, item) for group, items in enumerate(item_lists) for item in items
    ]
    df = spark.createDataFrame(
        [(n, *entry) for n, entry in enumerate(entries)], ["n", "g", "i"]
    )
    return item_lists, ItemGroups.gather(df, "g", "i", spread_by="n")


def collect_pair_counts(pairs_df):
    return {
        (a, b): total
        for a, b, total in pairs_df.groupBy(*PAIR_COLUMNS).sum("copies").collect()
    }


def test_pair_counts_account_for_duplicate_items(mixed_groups):
    item_lists, item_groups = mixed_groups
    expected = Counter(
        pair for items in item_lists for pair in combinations(sorted(items), 2)
    )
    assert collect_pair_counts(item_groups.pairs()) == {
        (a, b): n for (a, b), n in expected.items() if a != b
    }
    assert item_groups.count() == len(item_lists)


def test_incremental_pairs_for_one_new_item_scale_linearly_with_group_size(spark):
    existing_df = spark.range(5000).select(lit(1).alias("g"), "id")
    new_pairs_df = generate_incremental_pairs(
        existing_df, existing_df.filter("id = 0").withColumn("id", lit(9999)), "g", "id"
    )
    assert collect_pair_counts(new_pairs_df) == {
        (item, 9999): 1 for item in range(5000)
    }
    assert (
        max(
            operator_row_counts(new_pairs_df, "SortMergeJoin")
            + operator_row_counts(new_pairs_df, "Generate")
        )
        <= 5001
    )


def test_hot_item_in_large_group_is_distributed_across_partitions(spark, no_broadcasts):
    spokes_df = spark.range(1, 20_001)
    hub_groups_df = spokes_df.select(
        col("id").alias("g"), explode(array(lit(0), "id")).alias("i")
    )
    large_group_df = spark.range(20_001).select(lit(0), "id")
    df = hub_groups_df.union(large_group_df).withColumn("n", F.hash("g", "i"))
    with settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        pairs_df = (
            ItemGroups.gather(df, "g", "i", spread_by="n").stored().recurring_pairs(2)
        )
        group_partitions = collect_tuples(
            pairs_df.select("group", spark_partition_id())
        )
    partition_sizes = Counter(
        partition_id for group, partition_id in group_partitions if group == 0
    )
    assert (
        partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 20_000 / 6
    )


def test_recurring_pairs_prune_only_infrequent_pairs(mixed_groups):
    item_lists, item_groups = mixed_groups
    expected = Counter(
        pair for items in item_lists for pair in combinations(sorted(set(items)), 2)
    )
    actual = collect_pair_counts(item_groups.distinct().recurring_pairs(3))
    assert actual.items() <= expected.items()
    assert actual.keys() >= {pair for pair, count in expected.items() if count >= 3}
    assert len(actual) < len(expected) / 2


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-50, 250), 300)
    edges = [*zip(chain, chain[1:]), *((2000, spoke) for spoke in range(1000, 1100))]
    edges += [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000)]
    actual_df = connected_components(spark.createDataFrame(edges, ["a", "b"]), "a", "b")
    components = (chain, [2000, *range(1000, 1100)], [3000, 3001, 3002])
    assert_same_rows(
        collect_tuples(actual_df),
        [(node, min(nodes)) for nodes in components for node in nodes],
    )


def test_pagerank_with_cliques_matches_expanded_edges(spark):
    pair_weights = {(1, 2): 3, (2, 3): 1, (7, 8): 2}
    cliques = [[2, 3, 4, 5], [4, 5, 6]]
    edges = [
        (*endpoints, weight)
        for pair, weight in pair_weights.items()
        for endpoints in permutations(pair)
    ]
    clique_edges = [
        (*endpoints, 1) for nodes in cliques for endpoints in permutations(nodes, 2)
    ]
    weights = defaultdict(Counter)
    for a, b, weight in edges + clique_edges:
        weights[a][b] += weight
    scores = dict.fromkeys(weights, 1 / 8)
    for _ in range(3):
        contributions = {node: scores[node] / weights[node].total() for node in weights}
        scores = {
            node: 0.15 / 8
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in neighbours.items()
            )
            for node, neighbours in weights.items()
        }

    members = [(clique, node) for clique, nodes in enumerate(cliques) for node in nodes]
    actual_df = weighted_pagerank(
        spark.createDataFrame(edges, ["node", "neighbour", "weight"]),
        rounds=3,
        damping=0.85,
        cliques=spark.createDataFrame(members, ["clique", "node"]),
    )
    assert_same_rows(
        collect_tuples(actual_df), [(n, weights[n].total(), scores[n]) for n in weights]
    )
