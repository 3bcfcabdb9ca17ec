"""Product recommendations for each customer.

The model: the probability of a customer's next new product is proportional to their affinity for
its category and, within the category, to the product's buyer count. Affinity is the number of
distinct products the customer bought in the category, smoothed with ``PRIOR_PURCHASES``
pseudo-counts that follow the overall purchase distribution.

The ranking within a category is therefore the same for all customers, so candidates can be limited
to the top unpurchased products in the customer's category rankings and the overall ranking. This
gives the exact top N without scoring the whole catalogue. The ``chart`` column is the ranking id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfwise.functions.codes import is_non_cancelled_order, normalize_code
from shelfwise.functions.dates import TimestampLike, moment
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.order_lines import join_order_lines
from shelfwise.operators.ranking import with_row_index
from shelfwise.runtime.scratch import materialize

PRIOR_PURCHASES = 5
PAGE_SIZE = 1024
_OVERALL_RANKING = 0


def recommend_products(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    cutoff: TimestampLike | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, based on orders before ``cutoff``."""
    eligible_orders = orders.filter(
        is_non_cancelled_order() & (col("order_date") < moment(cutoff))
    )
    customer_ids = customers.select("customer_id")
    customer_orders = lookup_join(
        eligible_orders, customer_ids, "customer_id", "left_semi", spread_by="order_id"
    )
    lines = join_order_lines(
        order_items,
        customer_orders.select("order_id", "customer_id"),
        products.select(
            "product_id", xxhash64(normalize_code("category")).alias("chart")
        ),
    )
    purchases = materialize(
        lines.select("customer_id", "product_id", "chart").distinct()
    )
    rankings = _build_rankings(purchases)
    product_ranks = rankings.select("product_id", "place", "first_place", "last_place")
    ranked_purchases = lookup_join(
        purchases, product_ranks, "product_id", spread_by="customer_id"
    )
    candidates = materialize(_get_top_unpurchased(ranked_purchases, top_n)).withColumn(
        "place", explode("places")
    )

    category_purchases = when(
        col("chart") != _OVERALL_RANKING, col("purchases")
    ).otherwise(0)
    score = category_purchases * col("chart_share") + PRIOR_PURCHASES * col(
        "overall_share"
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    product_shares = rankings.select(
        "place", "product_id", "chart", "chart_share", "overall_share"
    )
    return (
        lookup_join(candidates, product_shares, "place", spread_by="customer_id")
        .select("customer_id", "product_id", score.alias("score"))
        # Each product appears in two rankings, so 2 * top_n rows leave enough after deduplication.
        .withColumn("entry_rank", row_number().over(score_window))
        .filter(col("entry_rank") <= 2 * top_n)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .withColumn("recommendation_rank", row_number().over(score_window))
        .filter(col("recommendation_rank") <= top_n)
        .select("customer_id", "recommendation_rank", "product_id", "score")
    )


def _build_rankings(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, per category and overall.

    ``place`` is a global row index, so it identifies both a ranking and a rank within it.
    """
    buyer_counts = (
        purchases.groupBy("product_id", "chart")
        .agg(count("*").alias("buyers"))
        .withColumn("chart", explode(array("chart", lit(_OVERALL_RANKING))))
    )
    ranked = materialize(
        with_row_index(buyer_counts, ["chart", desc("buyers"), "product_id"], "place")
    )
    ranking_stats = ranked.groupBy("chart").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.sum("buyers").alias("chart_purchases"),
    )
    return materialize(
        lookup_join(ranked, ranking_stats, "chart", spread_by="product_id")
        .withColumn("chart_share", col("buyers") / col("chart_purchases"))
        .withColumn("overall_share", col("buyers") / purchases.agg(count("*")).scalar())
    )


def _get_top_unpurchased(ranked_purchases: DataFrame, wanted: int) -> DataFrame:
    """Return the purchase count and top unpurchased indices (``places``) per customer and ranking.

    Purchased indices are collected by page, which caps each array at ``PAGE_SIZE`` even for a
    customer who has bought everything. Each page's range also covers the empty pages before it.
    """
    rank_index = col("place")
    page_end = col("page_end")
    purchase_count = size("bought")
    page_window = Window.partitionBy("customer_id", "first_place").orderBy(page_end)
    full_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_last_page = lead(page_end).over(page_window).isNull()
    start = col("start")
    unpurchased = array_except(
        sequence(start, least("end", start + purchase_count + wanted)), "bought"
    )
    return (
        ranked_purchases.withColumn(
            "page_end", rank_index - rank_index % PAGE_SIZE + PAGE_SIZE - 1
        )
        .groupBy("customer_id", "first_place", "last_place", page_end)
        .agg(collect_list(rank_index).alias("bought"))
        .withColumns(
            {
                "start": coalesce(lag(page_end).over(page_window) + 1, "first_place"),
                "end": when(is_last_page, col("last_place")).otherwise(page_end),
                "bought_before": F.sum(purchase_count).over(page_window)
                - purchase_count,
                "purchases": F.sum(purchase_count).over(full_window),
            }
        )
        .filter(start - col("first_place") - col("bought_before") < wanted)
        .select(
            "customer_id", "purchases", F.slice(unpurchased, 1, wanted).alias("places")
        )
    )
