"""Streaming log of returned orders."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from shelfwise.operators.joins import lookup_join, build_key_range_filter
from shelfwise.returns.history import order_movements, returned_orders
from shelfwise.schema import LEDGER, ORDERS, TEXT
from shelfwise.sources.stored import LogTable
from shelfwise.streaming.job import StreamingJob

_ORDER_COLUMNS = ("order_id", "order_date")
_MOVEMENT_COLUMNS = ("transaction_type", "quantity_change", "transaction_date")
_LOG_ENTRY_SCHEMA = StructType(
    [
        LEDGER.struct["ledger_id"],
        *(ORDERS.struct[name] for name in _ORDER_COLUMNS),
        *(LEDGER.struct[name] for name in _MOVEMENT_COLUMNS),
    ]
)


class ReturnedOrdersLog(StreamingJob):
    """Join returned orders to their movements and log each match once both sides have arrived.

    Either side can be arbitrarily late, so a stream-stream join would have to hold the whole
    ledger in its state store. Incoming rows are buffered in Parquet instead, and a match is
    logged by the micro-batch that contains the later side. The buffer is sorted by order ID so
    that each micro-batch can skip data outside its own key range.
    """

    @cached_property
    def arrivals(self) -> LogTable:
        schema = StructType([*_LOG_ENTRY_SCHEMA, StructField("side", TEXT)])
        layout = {"partition_by": ["side"], "arranged_by": ["order_id", "ledger_id"]}
        return LogTable(self.spark, f"{self.folder}/arrivals", schema, **layout)

    @cached_property
    def table(self) -> LogTable:
        return LogTable(self.spark, f"{self.folder}/returns_log", _LOG_ENTRY_SCHEMA)

    def start(self, orders: DataFrame, ledger: DataFrame) -> StreamingQuery:
        """Start the query on the order and ledger streams. Both must have normalised codes."""
        movements = order_movements(ledger).select(
            "ledger_id", "order_id", *_MOVEMENT_COLUMNS
        )
        events = movements.withColumn("side", lit("movement")).unionByName(
            returned_orders(orders).select(*_ORDER_COLUMNS, lit("order").alias("side")),
            allowMissingColumns=True,
        )
        return self._start_batches(events, self._log_matches)

    def read(self) -> DataFrame:
        return self.table.read()

    def _log_matches(self, batch: DataFrame, batch_label: str) -> None:
        if not self.arrivals.has(batch_label):
            self.arrivals.append(batch, batch_label)
        if self.table.has(batch_label):
            return
        *prior_commits, latest_commit = self.arrivals.layers()
        orders, movements = _split_orders_and_movements(
            self.arrivals.read_commits([latest_commit])
        )
        if prior_commits:
            prior_orders, prior_movements = _split_orders_and_movements(
                self.arrivals.read_commits(prior_commits)
            )
            candidate_orders = orders.union(
                prior_orders.filter(build_key_range_filter(movements, "order_id"))
            )
            late_matches = _matches(
                prior_movements.filter(build_key_range_filter(orders, "order_id")),
                orders,
            )
            matches = _matches(movements, candidate_orders).union(late_matches)
        else:
            matches = _matches(movements, orders)
        self.table.append(matches, batch_label)


def _split_orders_and_movements(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        events.filter(col("side") == "order").select(*_ORDER_COLUMNS),
        events.filter(col("side") == "movement").drop("order_date"),
    )


def _matches(movements: DataFrame, orders: DataFrame) -> DataFrame:
    return lookup_join(movements, orders, "order_id", spread_by="ledger_id").select(
        *_LOG_ENTRY_SCHEMA.names
    )
