"""Row indexes, ntiles and running totals over a whole table.

An unpartitioned window would send every row to one task. These operators compute the same
results in parallel and are lazily evaluated, so they can be used in views.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from shelfwise.functions.columns import ColumnOrName
from shelfwise.functions.money import integer_divide
from shelfwise.operators.joins import join_null_safe

with warnings.catch_warnings():
    # The warning concerns passing timezone-aware timestamps through Arrow, which isn't done here.
    warnings.filterwarnings("ignore", message=".*PYARROW_IGNORE_TIMEZONE")
    from pyspark import pandas as pandas_on_spark

TIE_SALTS = 64
BAND_WIDTH = 100


def with_row_index(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must have no ties.

    After a range sort, Spark's distributed-sequence index counts the rows of each partition and
    numbers the partitions in parallel from those offsets. No row leaves the JVM.
    """
    option = "compute.default_index_type"
    index_type = "distributed-sequence"
    is_set = pandas_on_spark.get_option(option) == index_type
    with (
        nullcontext() if is_set else pandas_on_spark.option_context(option, index_type)
    ):
        indexed = rows.orderBy(*order_by).pandas_api().to_spark(index_col=name)
    return indexed.select(*rows.columns, name)


def assign_identity(
    rows: DataFrame,
    name: str,
    order_by: Sequence[ColumnOrName],
    start: int | Column = 1,
) -> DataFrame:
    """Add consecutive surrogate keys from ``start``, independent of the input partitioning."""
    return with_row_index(rows, order_by, name).withColumn(name, col(name) + start)


def ntile_start(tile: Column | int, row_count: Column, num_tiles: int) -> Column:
    """Return the zero-based start index of a one-based tile. As in NTILE, early tiles are larger."""
    prior_tiles = lit(tile) - 1
    return integer_divide(row_count, lit(num_tiles)) * prior_tiles + least(
        row_count % num_tiles, prior_tiles
    )


def with_ntiles(
    rows: DataFrame, orderings: Mapping[str, Column], num_tiles: int
) -> DataFrame:
    """Add a column for each ordering, containing the row's NTILE under that ordering.

    The orderings must be structs of the same type, without ties. A row with a null sort key is
    excluded from that ordering and gets null. Only the keys are sorted, all at once, to find the
    tile boundaries. Rows are then compared with those boundaries without being shuffled.
    """
    keys = rows.select(posexplode(array(*orderings.values())).alias("ordering", "key"))
    keys, ordering = keys.where(isnotnull("key")), col("ordering")
    ordering_ids = range(len(orderings))
    later_tiles = range(2, num_tiles + 1)

    row_counts = [count_if(ordering == ordering_id) for ordering_id in ordering_ids]
    start_positions = [
        offset + ntile_start(tile, row_count, num_tiles)
        for offset, row_count in zip(accumulate(row_counts, initial=lit(0)), row_counts)
        for tile in later_tiles
    ]
    fields = [f"key.{name}" for name in keys.schema["key"].dataType.names]
    boundary_rows = (
        with_row_index(keys, [ordering, *fields], "position")
        .withColumn("starts", keys.agg(array(*start_positions)).scalar())
        .where(array_contains("starts", col("position")))
    )
    boundary_orderings = [
        ordering_id for ordering_id in ordering_ids for _ in later_tiles
    ]
    boundary_conditions = (
        (ordering == ordering_id) & (col("position") == col("starts")[i])
        for i, ordering_id in enumerate(boundary_orderings)
    )
    boundaries = boundary_rows.agg(
        array(*(F.max(when(cond, col("key"))) for cond in boundary_conditions))
    )

    def compute_ntile(ordering_id: int, key: Column) -> Column:
        indexes = (
            i
            for i, boundary_ordering in enumerate(boundary_orderings)
            if boundary_ordering == ordering_id
        )
        boundary_flags = (
            when(key >= col("_firsts")[i], 1).otherwise(0) for i in indexes
        )
        return when(key.isNotNull(), sum(boundary_flags, lit(1)))

    ntile_cols = {
        name: compute_ntile(ordering_id, key)
        for ordering_id, (name, key) in enumerate(orderings.items())
    }
    return (
        rows.withColumn("_firsts", boundaries.scalar())
        .withColumns(ntile_cols)
        .drop("_firsts")
    )


def with_earlier(
    rows: DataFrame,
    values: Mapping[str, Column],
    *,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    period: Column,
    combine: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Add the running ``F.sum`` or ``F.max`` of each value over the preceding rows in the group.

    ``period`` must be non-decreasing in the sort order, like the date of a timestamp. Each period
    of a group is a separate window partition, which spreads out skewed groups; the totals of prior
    periods are carried forward. With no preceding rows, a sum is 0 and a maximum is null.
    """
    keyed = rows.withColumn("_part", struct(*within, period.alias("_period")))

    def limit_to_preceding(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    group_cols = (f"_part.{name}" for name in within)
    prior_periods = limit_to_preceding(
        Window.partitionBy(*group_cols).orderBy("_part._period")
    )
    prior_totals = (
        keyed.groupBy("_part")
        .agg(*(combine(value).alias(name) for name, value in values.items()))
        .select(
            "_part",
            *(combine(name).over(prior_periods).alias(f"_{name}") for name in values),
        )
    )

    def build_running_agg(name: str) -> Column:
        period_agg = combine(values[name]).over(
            limit_to_preceding(Window.partitionBy("_part").orderBy(*order_by))
        )
        if combine is F.max:
            return greatest(period_agg, f"_{name}")
        return coalesce(period_agg, lit(0)) + coalesce(f"_{name}", lit(0))

    joined = keyed.join(prior_totals, "_part")
    return joined.select(
        *rows.columns, *(build_running_agg(name).alias(name) for name in values)
    )


def with_ranking_stats(
    rows: DataFrame, amount_col: str, *, spread_by: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank and totals within its group, ordered by ``amount_col`` descending.

    * ``running_total``: the sum of all amounts at or above the row's own, so ties share it
    * ``grand_total``: the sum of all amounts
    * ``rank``: 1 plus the number of rows with a higher amount; nulls rank last

    Equal amounts are pre-aggregated into at most ``TIE_SALTS`` rows, which are bucketed into
    bands of ``BAND_WIDTH``. For amounts with two decimal places, this bounds the size of a band.
    The group-wide window sees only one summary row per band, and since each additional band
    requires a larger amount, the band count grows no faster than the square root of the total.
    """
    salted = rows.withColumn("_tie", pmod(F.hash(spread_by), lit(TIE_SALTS)))
    partial_totals = (
        salted.groupBy(*within, amount_col, "_tie")
        .agg(F.sum(amount_col).alias("_amount"), count("*").alias("_rows"))
        .withColumn("_band", floor(col(amount_col) / BAND_WIDTH))
    )

    group_window = Window.partitionBy(*within).orderBy(desc("_band"))
    higher_bands = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = (
        partial_totals.groupBy(*within, "_band")
        .agg(F.sum("_amount").alias("_amount"), F.sum("_rows").alias("_rows"))
        .select(
            *within,
            "_band",
            coalesce(F.sum("_amount").over(higher_bands), lit(0)).alias(
                "_amount_above"
            ),
            coalesce(F.sum("_rows").over(higher_bands), lit(0)).alias("_rows_above"),
            F.sum("_amount").over(all_bands).alias("grand_total"),
        )
    )

    band_window = Window.partitionBy(*within, "_band").orderBy(desc(amount_col))
    tie_window = band_window.rangeBetween(Window.currentRow, Window.currentRow)
    band_running_totals = partial_totals.withColumns(
        {
            "_amount": coalesce(F.sum("_amount").over(band_window), lit(0)),
            "_rows": F.sum("_rows").over(band_window) - F.sum("_rows").over(tie_window),
        }
    )
    ranking_stats = join_null_safe(
        band_running_totals, band_offsets, [*within, "_band"]
    ).select(
        *within,
        amount_col,
        "_tie",
        (col("_amount_above") + col("_amount")).alias("running_total"),
        "grand_total",
        (col("_rows_above") + col("_rows") + 1).alias("rank"),
    )
    return join_null_safe(salted, ranking_stats, [*within, amount_col, "_tie"]).drop(
        "_tie"
    )
