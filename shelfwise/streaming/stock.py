"""Streaming stock balances and dead stock alerts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import TimestampLike
from shelfwise.functions.money import to_money
from shelfwise.inventory.dead_stock import (
    HOLDING_COLUMNS,
    IDLE_DAYS,
    format_alerts,
    merge_activity,
    aggregate_holding_activity,
    is_dead_stock,
)
from shelfwise.inventory.positions import POSITION_KEY
from shelfwise.operators.movements import at_known_warehouses
from shelfwise.runtime.session import default_settings
from shelfwise.sources.stored import KeyedTable
from shelfwise.streaming.job import StreamingJob

# State grows with the catalogue, so use RocksDB to keep it on disk and off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StockBalances(StreamingJob):
    """Maintain stock on hand and its value per position.

    The state store holds the running totals, and each micro-batch upserts the changed positions.
    """

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/balances", POSITION_KEY)

    def start(
        self, ledger: DataFrame, products: DataFrame, warehouses: DataFrame
    ) -> StreamingQuery:
        totals = ledger.groupBy(*POSITION_KEY).agg(
            sum_or_zero("quantity_change").alias("on_hand"),
            count("*").alias("movement_count"),
            F.max("transaction_date").alias("last_movement_at"),
        )
        balances = (
            at_known_warehouses(totals, warehouses)
            .join(products, "product_id")
            .select(
                *POSITION_KEY,
                "on_hand",
                to_money(col("on_hand") * col("unit_cost")).alias("stock_value"),
                "movement_count",
                "last_movement_at",
            )
        )
        # Replayed batches are written again: upserting totals is idempotent, and Spark only
        # commits a batch's state if the batch is fully consumed.
        with default_settings(self.spark, STATE_SETTINGS):
            return self._start_batches(balances, self.table.upsert, mode="update")

    def read(self) -> DataFrame:
        return self.table.read()


class DeadStockAlerts(StreamingJob):
    """Maintain holdings with an ``is_alert`` flag that each micro-batch sets or clears.

    Each micro-batch is aggregated by holding and merged with the stored rows for those keys only.
    """

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/holdings", HOLDING_COLUMNS)

    def start(
        self,
        ledger: DataFrame,
        products: DataFrame,
        warehouses: DataFrame,
        as_of: TimestampLike | None = None,
        idle_days: int = IDLE_DAYS,
    ) -> StreamingQuery:
        is_alert = is_dead_stock(as_of, idle_days).eqNullSafe(True)

        def upsert_holdings(movements: DataFrame, batch_label: str) -> None:
            if self.table.has(batch_label):
                return
            activity = aggregate_holding_activity(
                movements, products, warehouses
            ).persist()
            try:
                holdings = self._to_date(activity).withColumn("is_alert", is_alert)
                self.table.upsert(holdings.hint("rebalance"), batch_label)
            finally:
                activity.unpersist()

        return self._start_batches(ledger, upsert_holdings)

    def read(
        self, as_of: TimestampLike | None = None, idle_days: int = IDLE_DAYS
    ) -> DataFrame:
        """Return alerts at ``as_of``, including holdings that went idle since their last update."""
        return format_alerts(
            self.table.read().filter(is_dead_stock(as_of, idle_days)), as_of
        )

    def _to_date(self, activity: DataFrame) -> DataFrame:
        """Merge a batch's activity with the stored activity for the same holdings."""
        if not self.table.exists():
            return activity
        stored_activity = self.table.read_keys(activity).select(*activity.columns)
        return merge_activity(activity.unionByName(stored_activity), *HOLDING_COLUMNS)
