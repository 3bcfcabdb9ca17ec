"""Retention analysis for monthly customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfwise.functions.codes import is_non_cancelled_order
from shelfwise.functions.dates import month_label, month_number, month_start
from shelfwise.functions.money import from_cents, percent, to_cents


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention (the share that ordered) and spend by cohort and months since joining.

    Orders placed before the join month and customers without a join date are excluded.
    """
    customer_cohorts = customers.select(
        "customer_id", month_start("join_date").alias("cohort")
    ).dropna()
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    return (
        orders.filter(is_non_cancelled_order())
        .groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(F.sum(to_cents("total_amount")).alias("cents"))
        .join(customer_cohorts, "customer_id")
        .withColumn("months_since_join", col("month") - month_number("cohort"))
        .filter(col("months_since_join") >= 0)
        .groupBy("cohort", "months_since_join")
        .agg(count("*").alias("active_customers"), F.sum("cents").alias("cents"))
        .join(cohort_sizes, "cohort")
        .select(
            month_label("cohort").alias("cohort"),
            "months_since_join",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_percent"),
            from_cents("cents").alias("spend"),
        )
    )
