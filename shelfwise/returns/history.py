"""Reports on the stock movements associated with returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfwise.functions.codes import category_code, is_return, is_returned_order
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import days_between
from shelfwise.functions.money import ratio
from shelfwise.operators.joins import SkewJoiner, lookup_join
from shelfwise.operators.movements import filter_by_date_range, net_units


def order_movements(ledger: DataFrame) -> DataFrame:
    """Return movements with a non-null ``reference_id``, renamed to ``order_id``."""
    movements = ledger.filter(col("reference_id").isNotNull())
    return movements.withColumnRenamed("reference_id", "order_id")


def returned_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_returned_order()).select("order_id", "order_date", "status")


def returned_orders_log(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """List all movements that reference a returned order, including the original sales."""
    return lookup_join(
        order_movements(ledger),
        returned_orders(orders),
        "order_id",
        spread_by="ledger_id",
    ).select(
        "order_id",
        "order_date",
        col("status").alias("order_status"),
        "transaction_type",
        "quantity_change",
        "transaction_date",
    )


def return_lag_by_category(
    ledger: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the mean, median, p90 and maximum days from order to return per category.

    Percentiles are exact. They are derived from a histogram of lag in whole days, which avoids
    sorting or collecting a category's individual returns.
    """
    returns = order_movements(filter_by_date_range(ledger.filter(is_return())))
    joiner = SkewJoiner(returns, "order_id", "product_id", spread_by="ledger_id")
    with_orders = joiner.join(
        returns, orders.select("order_id", "order_date").dropna(), "order_id"
    )
    enriched = joiner.join(
        with_orders, products.select("product_id", category_code()), "product_id"
    )

    lag, count = col("lag"), col("returns")
    category_window = Window.partitionBy("category")

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("returns_so_far") * 100 >= col("all_returns") * percent, lag)
        )

    return (
        enriched.groupBy(
            "category", days_between("order_date", "transaction_date").alias("lag")
        )
        .agg(F.count("*").alias("returns"), F.sum(net_units()).alias("units"))
        .withColumn("returns_so_far", F.sum(count).over(category_window.orderBy(lag)))
        .withColumn("all_returns", F.sum(count).over(category_window))
        .groupBy("category")
        .agg(
            F.sum(count).alias("return_count"),
            sum_or_zero("units").alias("units_returned"),
            ratio(F.sum(lag * count), F.sum(count)).alias("avg_lag_days"),
            percentile(50).alias("median_lag_days"),
            percentile(90).alias("p90_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
