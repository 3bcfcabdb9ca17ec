"""Market basket queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.baskets import affinity, network, rules, similarity, top_pairs
from shelfwise.sources.tables import open_tables


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of products was bought together, as a basis for cross-selling."""
    return affinity.basket_affinity(*_load_basket_tables(spark, data_dir))


def top_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent pairs with their product names."""
    return affinity.top_basket_pairs(*_load_basket_tables(spark, data_dir))


def approx_top_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most frequent product id pairs without counting every pair."""
    pairs = top_pairs.approx_top_pairs(*_load_basket_tables(spark, data_dir))
    return pairs.toDF("product_a", "product_b", "estimated_frequency")


def cross_sell_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cross-sell recommendations for each product."""
    return affinity.cross_sell_partners(*_load_basket_tables(spark, data_dir))


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift to distinguish product affinity from popularity."""
    return rules.basket_association_rules(*_load_basket_tables(spark, data_dir))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four products that could be sold as bundles."""
    return rules.frequent_bundles(*_load_basket_tables(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently co-purchased products into families for shelf placement."""
    return network.product_families(*_load_basket_tables(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score co-purchase centrality to identify anchor products to keep in the assortment."""
    return network.product_centrality(*_load_basket_tables(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with similar buyer sets across all orders."""
    tables = open_tables(spark, data_dir)
    return similarity.find_similar_products(
        tables.orders, tables.order_items, tables.products
    )


def _load_basket_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, data_dir)
    return tables.order_items, tables.products
