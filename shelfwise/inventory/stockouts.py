"""Detect stockout episodes from each position's running ledger balance.

A running balance needs a position's movements in order, and a hot key can have too many for one
task. Hot positions are therefore range-partitioned into evenly sized slices. Each slice's running
balance starts from its opening balance, and episodes that cross slice boundaries are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfwise.inventory.positions import POSITION_KEY, position_window
from shelfwise.operators.joins import SkewJoiner
from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.session import shuffle_partitions

_LEDGER_SORT_KEY = ("transaction_date", "ledger_id")


def stockout_episodes(ledger: DataFrame) -> DataFrame:
    """Return each run of consecutive movements that left a position's balance at or below zero.

    ``ended_at`` is the timestamp of the restocking movement, or null if the stockout is ongoing.
    Movements with a null warehouse, product, quantity or timestamp are ignored.
    """
    movements = ledger.select(
        *POSITION_KEY, *_LEDGER_SORT_KEY, "quantity_change"
    ).dropna()
    position_hash = xxhash64(*POSITION_KEY)
    skew_joiner = SkewJoiner(
        movements.withColumn("position", position_hash),
        "position",
        spread_by="ledger_id",
    )
    hot_keys = skew_joiner.hot_values["position"]

    single_slice_cols = {"slice": lit(0), "opening": lit(0)}
    non_skewed = movements.filter(~position_hash.isin(hot_keys)).withColumns(
        single_slice_cols
    )
    episodes = _get_partial_episodes(non_skewed).drop("slice", "run")
    if hot_keys:
        sliced = _assign_slices(movements.filter(position_hash.isin(hot_keys)))
        episodes = episodes.unionByName(
            _merge_partial_episodes(_get_partial_episodes(sliced))
        )
    return episodes.filter(col("movement_count") > 0)


def _assign_slices(movements: DataFrame) -> DataFrame:
    """Add each movement's ``slice`` and the ``opening`` balance of its position in that slice."""
    num_slices = shuffle_partitions(movements.sparkSession)
    partitioned = movements.repartitionByRange(
        num_slices, *POSITION_KEY, *_LEDGER_SORT_KEY
    )
    # Range bounds are sampled, so materialize the slices to keep them stable downstream.
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    opening_balances = broadcast(_get_boundary_opening_balances(sliced))
    return sliced.join(opening_balances, ["slice", *POSITION_KEY], "left").fillna(
        {"opening": 0}
    )


def _get_boundary_opening_balances(movements: DataFrame) -> DataFrame:
    """Return the ``opening`` balance of each slice's first and last position.

    Only these positions can span slices, so at most two rows per slice are needed.
    """
    position_change = struct(*POSITION_KEY, "change")
    running_window = position_window().orderBy("slice")
    return (
        movements.groupBy("slice", *POSITION_KEY)
        .agg(F.sum("quantity_change").alias("change"))
        .groupBy("slice")
        .agg(
            array_distinct(array(F.min(position_change), F.max(position_change))).alias(
                "ends"
            )
        )
        .select("slice", inline("ends"))
        .withColumn("opening", F.sum("change").over(running_window) - col("change"))
        .drop("change")
    )


def _get_partial_episodes(sliced: DataFrame) -> DataFrame:
    """Return one row per episode and slice, with the restock time if it ends in that slice."""
    running_window = (
        position_window("slice")
        .orderBy(*_LEDGER_SORT_KEY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    balance = col("balance")
    change = col("quantity_change")
    timestamp = col("transaction_date")
    is_stockout = balance <= 0
    was_stockout = balance - change <= 0
    restock_flag = (~is_stockout).cast("long")
    return (
        sliced.withColumn(
            "balance", col("opening") + F.sum(change).over(running_window)
        )
        .filter(is_stockout | was_stockout)
        .withColumns(
            {
                "run": F.sum(restock_flag).over(running_window) - restock_flag,
                "step": count("*").over(running_window),
            }
        )
        .groupBy("slice", *POSITION_KEY, "run")
        .agg(
            min_by("ledger_id", when(is_stockout, col("step"))).alias(
                "start_ledger_id"
            ),
            F.min(when(is_stockout, timestamp)).alias("started_at"),
            F.max(when(~is_stockout, timestamp)).alias("ended_at"),
            count_if(is_stockout).alias("movement_count"),
            F.min(when(is_stockout, balance)).alias("lowest_balance"),
        )
    )


def _merge_partial_episodes(partial_episodes: DataFrame) -> DataFrame:
    """Merge each open partial episode with its continuations in subsequent slices.

    Only a slice's first partial episode and its open one can cross a boundary. All others get
    their own group, so no group has more than two rows per slice.
    """
    has_ended = col("ended_at").isNotNull()
    is_complete = (col("run") > 0) & has_ended
    merge_window = position_window("alone").orderBy("slice", "run")
    end_flag = has_ended.cast("long")
    return (
        partial_episodes.withColumn("alone", when(is_complete, col("start_ledger_id")))
        .withColumn("episode", F.sum(end_flag).over(merge_window) - end_flag)
        .groupBy(*POSITION_KEY, "alone", "episode")
        .agg(
            min_by("start_ledger_id", "slice").alias("start_ledger_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("movement_count").alias("movement_count"),
            F.min("lowest_balance").alias("lowest_balance"),
        )
        .drop("alone", "episode")
    )
