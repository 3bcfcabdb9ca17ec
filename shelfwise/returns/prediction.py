"""Prediction of an order's return probability from features available at order time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
)

from shelfwise.functions.codes import (
    category_code,
    is_returned_order,
    is_non_cancelled_order,
    normalize_code,
)
from shelfwise.functions.dates import TimestampLike, moment
from shelfwise.operators.classifier import fit_probability
from shelfwise.operators.joins import SkewJoiner, lookup_join
from shelfwise.runtime.scratch import materialize

FOLDS = 5
# Number of observations at which a group's own return rate and the prior have equal weight.
SMOOTHING_PRIOR_ROWS = 100


def predict_order_returns(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    cutoff: TimestampLike,
) -> DataFrame:
    """Train on non-cancelled orders before ``cutoff`` and score those placed at or after it.

    The features are an order's line count, its value, and the historical return rates of its
    sales channel and of its lines' categories and suppliers. ``was_returned`` is a scored order's
    actual outcome, included for model evaluation; it never affects the predictions.
    """
    is_train = col("order_date") < moment(cutoff)
    headers = orders.filter(
        is_non_cancelled_order() & col("order_date").isNotNull()
    ).select(
        "order_id",
        "warehouse_id",
        "total_amount",
        is_returned_order().alias("was_returned"),
        when(is_train, is_returned_order()).alias("outcome"),
        when(is_train, pmod(F.hash("order_id"), lit(FOLDS)))
        .otherwise(FOLDS)
        .alias("fold"),
    )
    labeled_count, returned_count = headers.agg(
        count("outcome"), count_if("outcome")
    ).first()
    overall_rate = (returned_count + 1) / (labeled_count + 2)

    channels = warehouses.select(
        "warehouse_id", normalize_code("warehouse_type").alias("channel")
    )
    with_channel = lookup_join(
        headers, channels, "warehouse_id", "left", spread_by="order_id"
    )
    features_df = materialize(
        _with_risks(with_channel, ["channel"], overall_rate, spread_by="order_id")
        .join(
            _aggregate_line_risks(order_items, headers, products, overall_rate),
            "order_id",
            "left",
        )
        .fillna(0, ["line_count", "category_risk", "supplier_id_risk"])
    )

    features = [
        log("channel_risk"),
        log1p("line_count"),
        log1p(greatest("total_amount", lit(0))),
        log1p("category_risk"),
        log1p("supplier_id_risk"),
    ]
    label = col("outcome")
    probability = fit_probability(
        features_df.filter(label.isNotNull()), features, label
    )
    return features_df.filter(label.isNull()).select(
        "order_id", "line_count", "was_returned", probability.alias("probability")
    )


def _aggregate_line_risks(
    order_items: DataFrame, headers: DataFrame, products: DataFrame, overall_rate: float
) -> DataFrame:
    """Compute each order's line count and its summed category and supplier risks."""
    joiner = SkewJoiner(
        order_items, "order_id", "product_id", spread_by="order_item_id"
    )
    catalogue = products.select("product_id", category_code(), "supplier_id")
    lines = joiner.join(
        order_items, headers.select("order_id", "outcome", "fold"), "order_id"
    )
    lines = joiner.join(lines, catalogue, "product_id", "left")
    group_cols = ["category", "supplier_id"]
    lines = materialize(
        lines.select("order_item_id", "order_id", "outcome", "fold", *group_cols)
    )
    return (
        _with_risks(lines, group_cols, overall_rate, spread_by="order_item_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            *(F.sum(f"{group}_risk").alias(f"{group}_risk") for group in group_cols),
        )
    )


def _with_risks(
    df: DataFrame, group_cols: Sequence[str], overall_rate: float, spread_by: str
) -> DataFrame:
    """Add ``<group>_risk``: the group's smoothed return rate, relative to the overall rate.

    Uses out-of-fold target encoding so that a row's label doesn't leak into its features.
    Orders to be scored are in a separate, unlabeled fold.
    """

    def compute_risk(group: str) -> Column:
        def sum_out_of_fold(count_col: str) -> Column:
            in_fold_sum = F.sum(count_col).over(Window.partitionBy(group, "fold"))
            return F.sum(count_col).over(Window.partitionBy(group)) - in_fold_sum

        numerator = sum_out_of_fold("returned") / overall_rate + SMOOTHING_PRIOR_ROWS
        return (numerator / (sum_out_of_fold("known") + SMOOTHING_PRIOR_ROWS)).alias(
            f"{group}_risk"
        )

    join_key = xxhash64(
        *group_cols, *(isnull(group) for group in group_cols), "fold"
    ).alias("cell")
    risks = materialize(
        df.groupBy(*group_cols, "fold")
        .agg(count("outcome").alias("known"), count_if("outcome").alias("returned"))
        .select(join_key, *map(compute_risk, group_cols))
    )
    return lookup_join(
        df.select("*", join_key), risks, "cell", spread_by=spread_by
    ).drop("cell")
