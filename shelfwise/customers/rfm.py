"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from shelfwise.functions.codes import category_code, is_non_cancelled_order
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import TimestampLike, days_between, moment
from shelfwise.functions.money import from_cents, percent, to_cents
from shelfwise.operators.order_lines import join_order_lines
from shelfwise.operators.ranking import with_ntiles
from shelfwise.runtime.scratch import materialize

MAX_SCORE = 4
QUANTILE_ACCURACY = 2000
MEASURES = ("recency_days", "frequency_orders", "monetary_total")
SCORES = ("r_score", "f_score", "m_score")
_MOST_RECENT = 2**62


def customer_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate non-cancelled orders into order count, spend and latest order date per customer."""
    return (
        orders.filter(is_non_cancelled_order() & col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("frequency_orders"),
            from_cents(F.sum(to_cents("total_amount"))).alias("monetary_total"),
            F.max("order_date").alias("last_order_date"),
            *extra_aggs,
        )
    )


def segment_customers(
    customers: DataFrame, orders: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Return the RFM measures, quartile scores and segment of each customer with orders.

    Scores range from 1 (bottom quartile by rank) to 4. Ties are broken by customer id, so tied
    customers can fall in different quartiles, but the result is deterministic. Customers in the
    top quartile of every measure are CHAMPION; otherwise the bottom recency quartile is LOST and
    the top frequency quartile is LOYAL.
    """
    measures = _with_recency(
        customer_totals(orders).join(customers, "customer_id"), as_of
    )
    sort_keys = {
        score: _sort_key(metric) for score, metric in _get_score_metrics().items()
    }
    scored = with_ntiles(measures, sort_keys, MAX_SCORE)
    return scored.withColumn("customer_segment", _segment(*map(col, SCORES)))


def customer_rfm(
    customers: DataFrame, orders: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Return each buyer's name, RFM measures and segment, including orders after ``as_of``."""
    name_columns = ["first_name", "last_name"]
    segments = segment_customers(
        customers.select("customer_id", *name_columns), orders, as_of
    )
    return segments.select(*name_columns, *MEASURES, "customer_segment")


def customers_by_spend(rfm: DataFrame) -> DataFrame:
    """Sort the output of ``customer_rfm`` by spend descending, with nulls last."""
    return rfm.orderBy(desc("monetary_total"))


def rfm_segment_migration(
    customers: DataFrame, orders: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return the customer count and spend change for each segment transition.

    Each snapshot includes only orders placed by its cutoff. Customers with no orders as of
    ``start`` are NEW.
    """
    cutoffs = {"from": moment(start), "to": moment(end)}

    def aggregate_metrics(cutoff: Column) -> Column:
        is_placed = col("order_date") <= cutoff
        metrics = (
            -days_between(F.max(when(is_placed, col("order_date"))), cutoff),
            count_if(is_placed),
            F.sum(when(is_placed, to_cents("total_amount"))),
        )
        fields = (metric.alias(score) for metric, score in zip(metrics, SCORES))
        return when(count_if(is_placed) > 0, struct(*fields))

    def assign_segment(snapshot: str) -> Column:
        segment = _segment(*(col(f"{snapshot}_{score}") for score in SCORES))
        return (
            when(isnull(snapshot), "NEW")
            .otherwise(segment)
            .alias(f"{snapshot}_segment")
        )

    customer_metrics = (
        orders.filter(is_non_cancelled_order())
        .groupBy("customer_id")
        .agg(
            *(
                aggregate_metrics(cutoff).alias(snapshot)
                for snapshot, cutoff in cutoffs.items()
            )
        )
        .join(customers.select("customer_id"), "customer_id")
    )
    sort_keys = {
        f"{snapshot}_{score}": when(
            isnotnull(snapshot), _sort_key(col(snapshot)[score])
        )
        for snapshot in cutoffs
        for score in SCORES
    }
    spend_change = sum_or_zero("to.m_score") - sum_or_zero("from.m_score")
    return (
        with_ntiles(customer_metrics, sort_keys, MAX_SCORE)
        .filter(isnotnull("to"))
        .groupBy(*map(assign_segment, cutoffs))
        .agg(
            count("*").alias("customer_count"),
            from_cents(spend_change).alias("spend_change"),
        )
    )


def segment_category_spend(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Return buyers, orders, units, spend and share of segment spend per segment and category.

    Lines are pre-aggregated by order and then by customer ahead of each join, which also turns
    both distinct counts into plain sums.
    """
    segments = segment_customers(customers.select("customer_id"), orders, as_of)
    segment_cents = F.sum("cents").over(Window.partitionBy("customer_segment"))
    sum_aggs = [sum_or_zero(name).alias(name) for name in ("units", "cents")]
    return (
        join_order_lines(
            order_items, products=products.select("product_id", category_code())
        )
        .withColumnRenamed("quantity", "units")
        .withColumn("cents", col("units") * to_cents("final_price"))
        .groupBy("order_id", "category")
        .agg(*sum_aggs)
        .join(orders.filter(is_non_cancelled_order()), "order_id")
        .groupBy("customer_id", "category")
        .agg(count("*").alias("order_count"), *sum_aggs)
        .join(segments, "customer_id")
        .groupBy("customer_segment", "category")
        .agg(
            count("*").alias("buyer_count"),
            F.sum("order_count").alias("order_count"),
            *sum_aggs,
        )
        .withColumn("spend", from_cents("cents"))
        .withColumn("share_percent", percent("cents", segment_cents))
        .drop("cents")
    )


def compute_dated_measures(
    customers: DataFrame, orders: DataFrame, as_of: TimestampLike | None
) -> DataFrame:
    """Compute ``MEASURES`` per known customer, excluding undated orders so no measure is null."""
    totals = customer_totals(orders.filter(col("order_date").isNotNull()))
    return (
        _with_recency(totals.join(customers, "customer_id", "left_semi"), as_of)
        .withColumn("monetary_total", coalesce("monetary_total", lit(0)))
        .select("customer_id", *MEASURES)
    )


def approx_rfm_scores(
    customers: DataFrame, orders: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Score customers by approximate quartiles, which avoids a sort and scores ties equally.

    The relative rank error of each boundary is at most ``1 / QUANTILE_ACCURACY``.
    """
    measures = materialize(compute_dated_measures(customers, orders, as_of))
    metrics = {
        score: metric.cast("double") for score, metric in _get_score_metrics().items()
    }
    probabilities = [i / MAX_SCORE for i in range(1, MAX_SCORE)]
    boundaries = measures.agg(
        *(
            percentile_approx(metric, probabilities, QUANTILE_ACCURACY)
            for metric in metrics.values()
        )
    ).first()
    return measures.withColumns(
        {
            score: sum(
                ((metric > quartile).cast("int") for quartile in quartiles or ()),
                lit(1),
            )
            for (score, metric), quartiles in zip(metrics.items(), boundaries)
        }
    )


def _with_recency(totals: DataFrame, as_of: TimestampLike | None) -> DataFrame:
    return totals.withColumn(
        "recency_days", days_between("last_order_date", moment(as_of))
    )


def _get_score_metrics() -> dict[str, Column]:
    """Map each score to its underlying metric, signed so that higher is better.

    Null spend ranks lowest. Null recency ranks highest, so that a customer with only undated
    orders isn't classified as LOST.
    """
    return {
        "r_score": coalesce(-col("recency_days"), lit(_MOST_RECENT)),
        "f_score": col("frequency_orders"),
        "m_score": (col("monetary_total") * 100).cast("long"),
    }


def _sort_key(metric: Column) -> Column:
    return struct(metric.cast("long").alias("merit"), "customer_id")


def _segment(r_score: Column, f_score: Column, m_score: Column) -> Column:
    return (
        when(least(r_score, f_score, m_score) == MAX_SCORE, "CHAMPION")
        .when(r_score == 1, "LOST")
        .when(f_score == MAX_SCORE, "LOYAL")
        .otherwise("STANDARD")
    )
