"""Reconcile outbound and inbound transfers between warehouses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)

from shelfwise.functions.codes import TRANSFER_IN, TRANSFER_OUT
from shelfwise.functions.dates import TimestampLike, moment
from shelfwise.functions.money import to_money
from shelfwise.operators.joins import SkewJoiner
from shelfwise.operators.movements import gross_units
from shelfwise.operators.queues import allocate_fifo
from shelfwise.operators.ranking import with_earlier
from shelfwise.runtime.scratch import materialize

# Tie-break order for events with the same timestamp: deadline, departure, arrival.
_DEADLINE, _SENT, _ARRIVED = range(3)


def unbalanced_transfers(
    ledger: DataFrame,
    products: DataFrame,
    as_of: TimestampLike | None = None,
    max_hours: int = 72,
) -> DataFrame:
    """Return one row per transfer with its ``status``, ignoring movements dated after ``as_of``.

    Arrivals are paired in FIFO order with the oldest unmatched departure of the same product and
    quantity in the preceding ``max_hours``; such pairs are MATCHED. An unmatched arrival is
    UNEXPECTED. An unmatched departure is IN_TRANSIT until ``max_hours`` have passed, then LOST. A
    movement without a product, timestamp or quantity is UNVERIFIABLE.
    """
    timestamp = col("transaction_date")
    transaction_type = col("transaction_type")
    limit = make_dt_interval(lit(0), lit(max_hours))
    transfers = materialize(
        ledger.filter(transaction_type.isin(TRANSFER_OUT, TRANSFER_IN))
        .filter(timestamp.isNull() | (timestamp <= moment(as_of)))
        .select(
            struct("product_id", gross_units().alias("quantity")).alias("queue"),
            struct("ledger_id", "warehouse_id", timestamp.alias("time")).alias(
                "movement"
            ),
            (transaction_type == TRANSFER_OUT).alias("is_out"),
        )
    )
    has_required_fields = isnotnull("queue.product_id") & isnotnull("movement.time")
    is_verifiable = (has_required_fields & (col("queue.quantity") > 0)).eqNullSafe(True)

    is_outbound = col("is_out")
    movement = col("movement")
    status = (
        when(isnull("out"), "UNEXPECTED")
        .when(isnotnull("in"), "MATCHED")
        .when(col("out.time") < moment(as_of) - limit, "LOST")
        .otherwise("IN_TRANSIT")
    )
    reconciled = _match_transfers(transfers.filter(is_verifiable), limit).withColumn(
        "status", status
    )
    unverifiable = transfers.filter(~is_verifiable).select(
        "queue",
        when(is_outbound, movement),
        when(~is_outbound, movement),
        lit("UNVERIFIABLE"),
    )
    all_transfers = reconciled.union(unverifiable).select("*", "queue.*")
    skew_joiner = SkewJoiner(
        transfers.select("queue.*"), "product_id", spread_by=struct("out", "in")
    )
    costs = products.select("product_id", "unit_cost")
    return skew_joiner.join(all_transfers, costs, "product_id", "left").select(
        col("out.ledger_id").alias("out_ledger_id"),
        col("in.ledger_id").alias("in_ledger_id"),
        "product_id",
        col("out.warehouse_id").alias("from_warehouse_id"),
        col("in.warehouse_id").alias("to_warehouse_id"),
        col("out.time").alias("sent_at"),
        col("in.time").alias("arrived_at"),
        "quantity",
        to_money(col("quantity") * col("unit_cost")).alias("cost_value"),
        "status",
    )


def _match_transfers(transfers: DataFrame, limit: Column) -> DataFrame:
    """Pair movements into rows of ``queue``, ``out`` and ``in``, with null for a missing side."""
    timestamp = col("movement.time")
    event_type = col("step")
    event_types = when(col("is_out"), lit([_SENT])).otherwise(
        lit([_DEADLINE, _ARRIVED])
    )
    events = transfers.withColumn("step", explode(event_types)).withColumn(
        "at", when(event_type == _DEADLINE, timestamp - limit).otherwise(timestamp)
    )
    running_counts = materialize(
        with_earlier(
            events,
            {
                "sent": (event_type == _SENT).cast("long"),
                "turn": (event_type == _ARRIVED).cast("long"),
            },
            within=["queue"],
            order_by=["at", event_type, "movement.ledger_id"],
            period=to_date("at"),
        )
    )

    def get_event_value(target_type: int, column: str) -> Column:
        return F.max(when(event_type == target_type, col(column)))

    requests = materialize(
        running_counts.filter(event_type != _SENT)
        .groupBy("queue", col("movement").alias("in"))
        .agg(
            get_event_value(_ARRIVED, "turn").alias("turn"),
            get_event_value(_DEADLINE, "sent").alias("expired"),
            get_event_value(_ARRIVED, "sent").alias("offered"),
        )
    )
    # Give each unmatched arrival its own negative join key to avoid skew from null keys.
    join_key = coalesce("taken", -1 - col("turn")).alias("sent")
    allocations = requests.join(allocate_fifo(requests), ["queue", "turn"])
    return (
        running_counts.filter(event_type == _SENT)
        .select("queue", "sent", col("movement").alias("out"))
        .join(allocations.select("queue", join_key, "in"), ["queue", "sent"], "full")
        .drop("sent")
    )
