"""Iterative algorithms on undirected graphs, implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from shelfwise.operators.joins import SkewJoiner, lookup_join
from shelfwise.runtime.scratch import IterationCheckpointer, materialize
from shelfwise.runtime.session import broadcast_limit, shuffle_partitions

CHECKPOINT_INTERVAL = 5
# Size of a (node id, double) row in Spark's internal row format.
BYTES_PER_CONTRIBUTION = 24
# Maximum contributions in one task's hash table, which can't spill to disk.
MAX_HASHED_CONTRIBUTIONS = 2_000_000
# Approximate maximum number of edges in one adjacency list.
LINKS_PER_LIST = 1024


def connected_components(edges_df: DataFrame, one: str, other: str) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest reachable node id.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Each iteration redirects edges to smaller node ids
    until every component is a star. The edge count never grows, and a path of n nodes converges
    in about log n iterations rather than n.
    """
    edges = edges_df.select(
        greatest(one, other).alias("high"), least(one, other).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    checkpointer = IterationCheckpointer()
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_run_star_iteration(edges))
    roots = edges.select("low", "low").toDF("node", "component").distinct()
    return edges.toDF("node", "component").unionByName(roots)


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    high = col("high")
    low = col("low")
    lowest = col("lowest")

    def find_min_neighbours(edges_df: DataFrame) -> DataFrame:
        return edges_df.groupBy(high).agg(F.min(low).alias("lowest"))

    min_neighbours = find_min_neighbours(edges).withColumnRenamed("high", "low")
    large_star_edges = (
        lookup_join(edges, min_neighbours, "low", "left", spread_by="high")
        .select(high, coalesce(lowest, low).alias("low"))
        .distinct()
    )
    return (
        SkewJoiner(edges, "high", spread_by="low")
        .join(large_star_edges, find_min_neighbours(large_star_edges), "high")
        .select(
            when(low == lowest, high).otherwise(low).alias("high"), lowest.alias("low")
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), count("*").alias("links"))
        .filter((col("is_high") == 1) & (col("links") > 1))
        .isEmpty()
    )


def weighted_pagerank(
    edges: DataFrame, rounds: int, damping: float, cliques: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` with its ``total_weight`` and PageRank ``score``; scores sum to 1.

    ``edges`` holds every edge in both directions as ``node``, ``neighbour`` and a positive
    ``weight``. ``cliques`` has a row per ``clique`` and ``node``, and implies an additional edge
    of weight 1 between every two nodes in a clique. Both are read in every iteration, so pass
    materialized DataFrames.
    """
    weights = edges.select("node", "weight", "neighbour")
    if cliques is not None:
        clique_joiner = SkewJoiner(
            cliques, "clique", "node", spread_by=struct("clique", "node")
        )
        clique_weights = _clique_contributions(
            cliques.withColumn("share", lit(0.0)), clique_joiner
        )
        weights = weights.unionByName(
            clique_weights.drop("flow"), allowMissingColumns=True
        )
    degree_aggs = F.sum("weight").alias("total_weight"), count("neighbour").alias(
        "links"
    )
    nodes = materialize(weights.groupBy("node").agg(*degree_aggs))
    node_count = nodes.count()
    uniform_score = 1 / max(node_count, 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    edge_joiner = SkewJoiner(edges, "node", spread_by="part")
    can_broadcast = node_count * BYTES_PER_CONTRIBUTION <= broadcast_limit(
        edges.sparkSession
    )
    adjacency = None if can_broadcast else _build_adjacency_lists(edges, nodes)
    # A shuffle hash join on the smaller contributions side avoids sorting all edges per iteration.
    can_hash_join = node_count <= MAX_HASHED_CONTRIBUTIONS * shuffle_partitions(
        edges.sparkSession
    )
    checkpointer = IterationCheckpointer()

    for iteration in range(rounds):
        # Within one plan the edges are shuffled only once. Cliques reference the scores several
        # times, though, so without a checkpoint the plan size would multiply in every iteration.
        if iteration and (cliques is not None or iteration % CHECKPOINT_INTERVAL == 0):
            scores = checkpointer.advance(scores)
        contribs = scores.select(
            "node", (col("score") / col("total_weight")).alias("share")
        )
        if can_broadcast:
            edge_contribs = edges.join(broadcast(contribs), "node")
        else:
            edge_contribs = (
                edge_joiner.join(
                    adjacency,
                    contribs.hint("shuffle_hash") if can_hash_join else contribs,
                    "node",
                )
                .select(
                    "share",
                    "weights",
                    posexplode("neighbours").alias("place", "neighbour"),
                )
                .withColumn("weight", get("weights", "place"))
            )
        messages = edge_contribs.select(
            "neighbour", "weight", col("weight") * col("share")
        )
        messages = messages.toDF("node", "weight", "flow")
        if cliques is not None:
            members = clique_joiner.join(cliques, contribs, "node")
            messages = messages.unionByName(
                _clique_contributions(members, clique_joiner)
            )
        scores = messages.groupBy("node").agg(
            F.sum("weight").alias("total_weight"),
            ((1 - damping) * uniform_score + damping * F.sum("flow")).alias("score"),
        )
    return scores


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect each node's ``neighbours`` and ``weights``, so iterations join lists, not edges.

    A high-degree node's edges are split across several lists, identified by ``part``.
    """
    high_degree = materialize(
        nodes.filter(col("links") > LINKS_PER_LIST).select("node", "links")
    )
    num_parts = coalesce(ceil(col("links") / LINKS_PER_LIST), lit(1))
    return materialize(
        lookup_join(edges, high_degree, "node", "left", spread_by="neighbour")
        .withColumn("part", pmod(xxhash64("neighbour"), num_parts))
        .repartition("node", "part")
        .groupBy("node", "part")
        .agg(collect_list(struct("neighbour", "weight")).alias("all"))
        .select("node", "part", "all.neighbour", "all.weight")
        .toDF("node", "part", "neighbours", "weights")
    )


def _clique_contributions(members: DataFrame, joiner: SkewJoiner) -> DataFrame:
    """Return each member's incoming contribution: its clique's total ``share`` minus its own."""
    totals = members.groupBy("clique").agg(
        count("*").alias("size"), F.sum("share").alias("all")
    )
    return (
        joiner.join(members, totals, "clique")
        .select("node", col("size") - 1, col("all") - col("share"))
        .toDF("node", "weight", "flow")
    )
