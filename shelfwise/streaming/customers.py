"""Streaming totals per customer."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfwise.customers.rfm import customer_totals
from shelfwise.functions.codes import is_non_cancelled_order
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.money import to_money
from shelfwise.operators.joins import (
    lookup_join,
    build_key_range_filter,
    filter_by_batch_keys,
)
from shelfwise.plans.merges import get_order_upserts
from shelfwise.plans.refresh import HISTORY
from shelfwise.runtime.session import target_file_count
from shelfwise.schema import ORDERS
from shelfwise.sources.database import ORDERS_BY_CUSTOMER
from shelfwise.sources.stored import KeyedTable, LogTable
from shelfwise.streaming.job import StreamingJob

_SUM_COLUMNS = ("frequency_orders", "priced_orders", "monetary_total")


class CustomerTotals(StreamingJob):
    """Maintains each customer's order count, spend and last order date from order updates.

    Each new order version is added to the totals and the previous version is retracted. A maximum
    can't be subtracted, so a retracted last order date is recomputed from the date changelog.
    Each table is sorted by its lookup key, so scans are pruned to the batch's key ranges.
    """

    @cached_property
    def orders(self) -> KeyedTable:
        """The current version of every order."""
        schema = ORDERS_BY_CUSTOMER.struct.add("previous", ORDERS.struct)
        key = [ORDERS.key]
        return KeyedTable(
            self.spark, f"{self.folder}/{ORDERS.name}", key, schema, arranged_by=key
        )

    @cached_property
    def dates(self) -> LogTable:
        """Changelog of order dates per customer; ``sign`` is 1 to add and -1 to retract."""
        sort_columns = ["customer_id", "order_date", "order_id"]
        return LogTable(
            self.spark, f"{self.folder}/order_dates", arranged_by=sort_columns
        )

    @cached_property
    def table(self) -> KeyedTable:
        key = ["customer_id"]
        return KeyedTable(
            self.spark, f"{self.folder}/customer_totals", key, arranged_by=key
        )

    def start(
        self, feed: DataFrame, orders: DataFrame, customers: DataFrame
    ) -> StreamingQuery:
        """Start consuming the order feed. ``orders`` is the initial snapshot for the first run."""
        customer_ids_df = customers.select("customer_id")
        totals_df = customer_totals(
            orders, count("total_amount").alias("priced_orders")
        )
        for table, initial_df in (
            (self.orders, orders),
            (self.dates, _entries(orders, 1).drop("total_amount")),
            (self.table, totals_df.join(customer_ids_df, "customer_id")),
        ):
            if not table.exists():
                table.replace(initial_df, HISTORY, ranges=target_file_count(orders))

        def process_batch(batch_df: DataFrame, label: str) -> None:
            if not self.orders.has(label):
                keyed_df = batch_df.filter(isnotnull("order_id"))
                self.orders.upsert(get_order_upserts(self.orders, keyed_df), label)
            changes_df = self.orders.read_commits([self.orders.labelled(label)])
            changelog_df = _entries(changes_df, 1).union(
                _entries(changes_df.select("previous.*"), -1)
            )
            if not self.dates.has(label):
                self.dates.append(changelog_df.drop("total_amount"), label)
            if not self.table.has(label):
                self._apply(changelog_df, customer_ids_df, label)

        return self._start_batches(feed, process_batch)

    def read(self) -> DataFrame:
        spend = when(col("priced_orders") > 0, col("monetary_total")).alias(
            "monetary_total"
        )
        active_df = self.table.read().filter(col("frequency_orders") > 0)
        return active_df.select(
            "customer_id", "frequency_orders", spend, "last_order_date"
        )

    def _apply(
        self, changelog_df: DataFrame, customer_ids_df: DataFrame, label: str
    ) -> None:
        sign = col("sign")
        amount = col("total_amount")
        deltas_df = changelog_df.select(
            "customer_id",
            sign.alias("frequency_orders"),
            when(amount.isNotNull(), sign).alias("priced_orders"),
            to_money(sign * amount).alias("monetary_total"),
            when(sign > 0, col("order_date")).alias("added"),
            when(sign < 0, col("order_date")).alias("removed"),
        )
        last_date = F.max("last_order_date")
        max_added_date = F.max("added")
        is_retracted = (F.max("removed") == last_date) & ~_is_true(
            max_added_date >= last_date
        )
        totals_df = (
            deltas_df.unionByName(
                self.table.read_keys(changelog_df), allowMissingColumns=True
            )
            .groupBy("customer_id")
            .agg(
                *(sum_or_zero(name).alias(name) for name in _SUM_COLUMNS),
                greatest(last_date, max_added_date).alias("last_order_date"),
                _is_true(is_retracted).alias("is_stale"),
            )
            .withColumn("monetary_total", to_money("monetary_total"))
            .join(
                filter_by_batch_keys(customer_ids_df, changelog_df, "customer_id"),
                "customer_id",
            )
            .persist()
        )
        try:
            recomputed_df = self._redated(totals_df.filter("is_stale"))
            upserts_df = (
                totals_df.filter(~col("is_stale"))
                .unionByName(recomputed_df)
                .drop("is_stale")
            )
            self.table.upsert(upserts_df.hint("rebalance"), label)
        finally:
            totals_df.unpersist()

    def _redated(self, totals_df: DataFrame) -> DataFrame:
        pruned_dates_df = self.dates.read().filter(
            build_key_range_filter(totals_df, "customer_id")
        )
        latest_dates_df = (
            lookup_join(
                pruned_dates_df,
                totals_df,
                "customer_id",
                "left_semi",
                spread_by="order_id",
            )
            .groupBy("customer_id", "order_date")
            .agg(F.sum("sign").alias("standing"))
            .filter(col("standing") > 0)
            .groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date"))
        )
        return totals_df.drop("last_order_date").join(
            latest_dates_df, "customer_id", "left"
        )


def _entries(orders: DataFrame, sign: int) -> DataFrame:
    eligible_df = orders.filter(is_non_cancelled_order() & isnotnull("customer_id"))
    columns = "order_id", "customer_id", "order_date", "total_amount"
    return eligible_df.select(*columns, lit(sign).alias("sign"))


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
