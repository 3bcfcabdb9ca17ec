"""Reconciliation of order headers, order lines and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from shelfwise.functions.codes import CANCELLED, is_return, is_sale
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.money import from_cents, to_money, to_cents
from shelfwise.operators.joins import SkewJoiner, lookup_join
from shelfwise.operators.movements import net_units
from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.sizing import bounded_tasks
from shelfwise.schema import LEDGER


def reconcile_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders whose total doesn't reconcile with their lines, with the first failed check."""
    line_cents = col("quantity") * to_cents("final_price")
    line_totals = order_items.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count(line_cents).alias("complete_lines"),
        F.sum(line_cents).alias("cents"),
    )
    problem = (
        when(col("line_count") == 0, "NO_LINES")
        .when(isnull("total_amount"), "NO_TOTAL")
        .when(col("complete_lines") < col("line_count"), "INCOMPLETE_LINES")
        .when(to_cents("total_amount") != col("cents"), "MISMATCH")
    )
    return (
        orders.join(line_totals, "order_id", "left")
        .fillna(0, ["line_count", "cents"])
        .select(
            "order_id",
            "total_amount",
            "line_count",
            from_cents("cents").alias("lines_amount"),
            to_money(col("total_amount") - from_cents("cents")).alias("difference"),
            problem.alias("problem"),
        )
        .filter(isnotnull("problem"))
    )


def reconcile_orders_with_ledger(
    orders: DataFrame, order_items: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return (order, product) pairs that are under-booked, over-booked or over-returned.

    A cancelled order should have no sales. Lines and movements are unioned instead of joined,
    so one shuffle on ``order_id`` serves both the aggregation and the join to the headers.
    Runs eagerly, with tasks sized for the input tables, and materializes only the mismatches.
    """
    key_cols = ["order_id", "product_id"]
    lines = order_items.select(
        *key_cols,
        col("order_item_id").alias("row_id"),
        col("quantity").alias("ordered_units"),
    )
    movements = ledger.filter(is_sale() | is_return()).select(
        col("reference_id").alias("order_id"),
        "product_id",
        col("ledger_id").alias("row_id"),
        when(is_sale(), -net_units()).alias("sold_units"),
        when(is_return(), net_units()).alias("returned_units"),
    )
    measures = ["ordered_units", "sold_units", "returned_units"]
    ordered, sold, returned = map(col, measures)
    problem = (
        when(sold < ordered, "UNDER_BOOKED")
        .when(sold > ordered, "OVER_BOOKED")
        .when(returned > sold, "OVER_RETURNED")
    )
    records = lines.unionByName(movements, allowMissingColumns=True).dropna(
        subset=key_cols
    )
    statuses = orders.select(
        "order_id", (col("status") == CANCELLED).alias("is_cancelled")
    )
    with bounded_tasks(orders, order_items, ledger):
        return materialize(
            lookup_join(records, statuses, "order_id", spread_by="row_id")
            .withColumn(
                "ordered_units", when(col("is_cancelled"), 0).otherwise(ordered)
            )
            .groupBy(*key_cols)
            .agg(*(sum_or_zero(name).alias(name) for name in measures))
            .select(*key_cols, *measures, problem.alias("problem"))
            .filter(isnotnull("problem"))
        )


def duplicate_postings(ledger: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return groups of postings that differ only by ID and occur more often than expected.

    A product can appear on several lines of an order, each justifying an identical posting. A
    sale matches lines with an equal or null quantity. A return may be partial, so it also matches
    lines with a larger quantity. At least one posting is always treated as valid.
    ``excess_quantity`` is the net stock impact of the excess postings. ``evidence`` is one of:

    * ORDER_LINES: the order has lines for the product, but too few;
    * SAME_INSTANT: there are no lines to compare, but the timestamps match to the microsecond;
    * UNVERIFIABLE: there are no lines or timestamps, so the postings may be separate events.
    """
    non_key_cols = [name for name in LEDGER.columns if name != LEDGER.key]
    key = LEDGER.key
    posting_count = col("posting_count")
    units = F.abs(net_units())
    duplicates = materialize(
        ledger.groupBy(*non_key_cols)
        .agg(F.min(key).alias("first_ledger_id"), count("*").alias("posting_count"))
        .filter(posting_count > 1)
        .withColumn("order_id", when(is_sale() | is_return(), col("reference_id")))
    )
    order_ids = duplicates.select("order_id").distinct()
    line_counts = (
        lookup_join(
            order_items, order_ids, "order_id", "left_semi", spread_by="order_item_id"
        )
        .groupBy(
            "order_id",
            "product_id",
            F.abs(col("quantity").cast("long")).alias("ordered"),
        )
        .agg(count("*").alias("line_count"))
    )
    ordered = col("ordered")
    matches_posting = (
        ordered.isNull() | (ordered == units) | (is_return() & (ordered > units))
    )
    evidence = (
        when(count("line_count") > 0, "ORDER_LINES")
        .when(isnotnull("transaction_date"), "SAME_INSTANT")
        .otherwise("UNVERIFIABLE")
    )
    expected_count = coalesce(F.sum(when(matches_posting, col("line_count"))), lit(1))
    return (
        SkewJoiner(duplicates, "order_id", spread_by="first_ledger_id")
        .join(duplicates, line_counts, "order_id", "left", also_on=["product_id"])
        .groupBy("first_ledger_id", *non_key_cols, posting_count)
        .agg(
            (posting_count - expected_count).alias("excess_count"),
            evidence.alias("evidence"),
        )
        .filter(col("excess_count") > 0)
        .withColumn("excess_quantity", col("excess_count") * net_units())
    )
