"""Customer reports and models over a directory of tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwise.customers import (
    churn,
    clustering,
    cohorts,
    recommendations,
    rfm,
    sketches,
)
from shelfwise.functions.dates import TimestampLike
from shelfwise.period import AS_OF, LAST_QUARTER_START, MID_YEAR
from shelfwise.runtime.scratch import resolve_output_folder
from shelfwise.sources.stored import StoredTable
from shelfwise.sources.tables import open_tables

_CHURN_CUTOFF = AS_OF - timedelta(days=90)


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Segment customers by recency, frequency and spend for campaign targeting."""
    tables = open_tables(spark, data_dir)
    return rfm.customer_rfm(tables.customers, tables.orders, as_of)


def customers_by_spend(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return the segmented customers in descending order of spend."""
    return rfm.customers_by_spend(customer_rfm(spark, data_dir, as_of))


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: TimestampLike = MID_YEAR,
    later: TimestampLike = AS_OF,
) -> DataFrame:
    """Report customer transitions between RFM segments from one point in time to another."""
    tables = open_tables(spark, data_dir)
    return rfm.rfm_segment_migration(tables.customers, tables.orders, earlier, later)


def segment_category_spend(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Aggregate spend by customer segment and product category."""
    tables = open_tables(spark, data_dir)
    return rfm.segment_category_spend(
        tables.customers, tables.orders, tables.order_items, tables.products, as_of
    )


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compute approximate RFM quartile scores without sorting, for large customer tables."""
    tables = open_tables(spark, data_dir)
    return rfm.approx_rfm_scores(tables.customers, tables.orders, as_of)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of new customers."""
    tables = open_tables(spark, data_dir)
    return cohorts.customer_cohort_retention(tables.customers, tables.orders)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Persist buyer sketches per category and month, and estimate distinct buyers from them."""
    tables = open_tables(spark, data_dir)
    sketch_table = StoredTable(
        spark, f"{resolve_output_folder(spark, target)}/buyer_sketches"
    )
    sketch_table.replace(
        sketches.buyer_sketches(tables.orders, tables.order_items, tables.products)
    )
    return sketches.estimate_distinct_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per warehouse and month."""
    return sketches.estimate_order_value_quantiles(open_tables(spark, data_dir).orders)


def cluster_customers(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Cluster customers into four segments using k-means."""
    tables = open_tables(spark, data_dir)
    return clustering.cluster_customers(tables.customers, tables.orders, as_of)


def predict_lost_customers(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = _CHURN_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of not ordering for 90 days, for retention campaigns."""
    tables = open_tables(spark, data_dir)
    return churn.predict_lost_customers(tables.customers, tables.orders, cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = LAST_QUARTER_START
) -> DataFrame:
    """Recommend 10 products per customer, excluding those already purchased."""
    tables = open_tables(spark, data_dir)
    return recommendations.recommend_products(
        tables.customers, tables.orders, tables.order_items, tables.products, cutoff
    )
