"""Customer churn prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from shelfwise.functions.codes import is_non_cancelled_order
from shelfwise.functions.dates import TimestampLike, days_before, days_between, moment
from shelfwise.operators.classifier import fit_probability
from shelfwise.runtime.scratch import materialize

DAYS_PER_YEAR = 365


def predict_lost_customers(
    customers: DataFrame,
    orders: DataFrame,
    cutoff: TimestampLike,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the churn probability of each customer with an order on or before ``cutoff``.

    Churn means placing no order in the next ``horizon_days``. The model trains on two snapshots
    whose labels were known by the cutoff: one horizon earlier, and one year earlier to capture
    seasonality. The returned ``stayed_away`` is the outcome observed so far, for evaluation only;
    it never leaks into the predictions.
    """
    lookbacks = sorted({0, horizon_days, max(horizon_days, DAYS_PER_YEAR)})
    snapshots = materialize(
        orders.filter(is_non_cancelled_order())
        .groupBy("customer_id")
        .agg(
            array(
                *(_build_snapshot(cutoff, days, horizon_days) for days in lookbacks)
            ).alias("all")
        )
        .join(customers, "customer_id", "left_semi")
        .select("customer_id", inline("all"))
        .filter(col("past_orders") > 0)
    )

    order_rate = col("past_orders") / (col("tenure_days") + horizon_days)
    features = [
        log(order_rate),
        log("past_orders"),
        log1p("recent_orders"),
        log1p("recency_days"),
        log1p(order_rate * col("recency_days")),
    ]
    is_current = col("lookback") == 0
    probability = fit_probability(
        snapshots.filter(~is_current), features, col("stayed_away")
    )
    return snapshots.filter(is_current).select(
        "customer_id",
        "past_orders",
        "recency_days",
        "stayed_away",
        probability.alias("probability"),
    )


def _build_snapshot(
    cutoff: TimestampLike, lookback_days: int, horizon_days: int
) -> Column:
    """Build a customer's features and churn label as of ``lookback_days`` before the cutoff."""
    order_date = col("order_date")
    snapshot_time = days_before(moment(cutoff), lookback_days)
    is_past = order_date <= snapshot_time
    is_recent = is_past & (order_date > days_before(snapshot_time, horizon_days))
    is_in_horizon = ~is_past & (order_date <= days_before(snapshot_time, -horizon_days))
    return struct(
        lit(lookback_days).alias("lookback"),
        count_if(is_past).alias("past_orders"),
        count_if(is_recent).alias("recent_orders"),
        days_between(F.max(when(is_past, order_date)), snapshot_time).alias(
            "recency_days"
        ),
        days_between(F.min(order_date), snapshot_time).alias("tenure_days"),
        (count_if(is_in_horizon) == 0).alias("stayed_away"),
    )
