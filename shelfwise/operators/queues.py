"""FIFO matching with expiry, without processing a whole queue sequentially in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from shelfwise.functions.money import integer_divide
from shelfwise.runtime.scratch import materialize

CHUNK_SIZE = 64
_UNBOUNDED = 2**61


def allocate_fifo(requests: DataFrame) -> DataFrame:
    """Allocate to each request the first available offer in its ``queue``, returned as ``taken``.

    A queue's offers are numbered from 0, as are its requests (``turn``). A request is eligible for
    offers from ``expired`` (inclusive) to ``offered`` (exclusive), both of which must be
    non-decreasing across turns. ``taken`` is null if no eligible offer is available.

    Each turn increments a pointer to the next available offer and clamps it between two bounds.
    Relative to the turn, each step is only a clamp, and consecutive clamps compose into a single
    one. The turns can therefore be combined chunk by chunk, as a parallel prefix scan.
    """
    turn, offered = col("turn"), col("offered")
    bounds = requests.select("queue", turn, col("expired") - turn, offered - turn - 1)
    first_available = greatest("before", "low")
    return _with_previous_value(bounds.toDF("queue", "turn", "low", "high")).select(
        "queue",
        turn,
        when(first_available <= col("high"), first_available + turn).alias("taken"),
    )


def _with_previous_value(steps: DataFrame) -> DataFrame:
    """Add the running value ``before`` each step, which clamps it to ``low`` and then ``high``."""
    chunks = steps.groupBy(
        "queue", integer_divide("turn", lit(CHUNK_SIZE)).alias("turn")
    ).agg(sort_array(collect_list(struct("turn", "low", "high"))).alias("steps"))
    chunk_steps = col("steps")
    if steps.filter(col("turn") >= CHUNK_SIZE).isEmpty():
        seeded_chunks = chunks.withColumn("before", lit(-_UNBOUNDED))
    else:
        chunk_bounds = {
            "low": _apply_clamp_steps(chunk_steps, lit(-_UNBOUNDED)),
            "high": _apply_clamp_steps(chunk_steps, lit(_UNBOUNDED)),
        }
        chunks = materialize(chunks.withColumns(chunk_bounds))
        start_values = _with_previous_value(chunks.drop("steps")).select(
            "queue", "turn", "before"
        )
        seeded_chunks = chunks.join(start_values, ["queue", "turn"])

    def add_previous_value(step: Column, index: Column) -> Column:
        return step.withField(
            "before", _apply_clamp_steps(F.slice(chunk_steps, 1, index), col("before"))
        )

    return seeded_chunks.select(
        "queue", inline(transform(chunk_steps, add_previous_value))
    )


def _apply_clamp_steps(steps: Column, start: Column) -> Column:
    return aggregate(
        steps, start, lambda acc, step: least(greatest(acc, step.low), step.high)
    )
