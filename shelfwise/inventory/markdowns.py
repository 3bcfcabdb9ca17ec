"""Dead stock sell-through rates by markdown level, estimated from historical lots.

Historical markdowns were randomly assigned, so their results are directly comparable. The model is
non-parametric; in practice the response is flat up to a threshold and then plateaus again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    map_from_entries,
    struct,
    when,
)

from shelfwise.functions.codes import category_code
from shelfwise.functions.dates import TimestampLike, days_before, moment
from shelfwise.operators.joins import broadcast_if_tiny, join_null_safe
from shelfwise.runtime.scratch import materialize
from shelfwise.schema import MARKDOWN_HISTORY

MARKDOWNS = (0, 10, 20, 30, 40, 50, 60, 70)
SALE_DAYS = 90
# Weight, in units, of the prior that smooths each estimate towards the average.
PRIOR_UNITS = 50


@dataclass(frozen=True)
class MarkdownResponse:
    """Sell-through rates by markdown, ``overall`` and per category, with a factor per warehouse."""

    overall: dict[int, float]
    categories: DataFrame
    warehouses: DataFrame

    def beside(self, positions: DataFrame) -> DataFrame:
        """Join positions to the category curves and warehouse factors used by ``sell_through``."""
        curves, factors = map(broadcast_if_tiny, (self.categories, self.warehouses))
        positions_with_factors = positions.join(factors, "warehouse_id", "left")
        return join_null_safe(positions_with_factors, curves, ["category"], "left")

    def sell_through(self, markdown: Column) -> Column:
        """Return a position's expected sell-through rate, or null for a markdown with no history."""
        base_rate = coalesce(col("curve")[markdown], _as_map(self.overall)[markdown])
        adjusted_rate = base_rate * coalesce("local_factor", lit(1.0))
        return when(adjusted_rate > 1, 1.0).otherwise(adjusted_rate)


def fit_markdown_response(
    history: DataFrame, products: DataFrame, as_of: TimestampLike | None = None
) -> MarkdownResponse:
    """Fit sell-through rates on lots of known products, excluding sales still running at ``as_of``.

    Lots are deduplicated, and those with invalid quantities or markdowns are dropped. Markdowns
    are rounded to the nearest step.
    """
    offered = col("units_offered")
    sold = col("units_sold")
    step = col("step")
    is_running = col("started_at") > days_before(moment(as_of), SALE_DAYS)
    sum_aggs = F.sum(offered).alias("units_offered"), F.sum(sold).alias("units_sold")
    unit_totals = materialize(
        history.drop(MARKDOWN_HISTORY.key)
        .filter(~is_running.eqNullSafe(True) & (offered > 0) & sold.between(0, offered))
        .filter(col("markdown_percent").between(MARKDOWNS[0], MARKDOWNS[-1]))
        .distinct()
        .groupBy(
            "product_id", "warehouse_id", F.round("markdown_percent", -1).alias("step")
        )
        .agg(*sum_aggs)
        .join(products, "product_id")
        .groupBy(category_code(), "warehouse_id", step)
        .agg(*sum_aggs)
    )
    overall_rates = dict(
        unit_totals.groupBy(step).agg(F.sum(sold) / F.sum(offered)).collect()
    )

    smoothed_rate = (F.sum(sold) + PRIOR_UNITS * _as_map(overall_rates)[step]) / (
        F.sum(offered) + PRIOR_UNITS
    )
    category_curves = materialize(
        unit_totals.groupBy("category", step)
        .agg(smoothed_rate.alias("share"))
        .groupBy("category")
        .agg(map_from_entries(collect_list(struct(step, "share"))).alias("curve"))
    )
    factor = (F.sum(sold) + PRIOR_UNITS) / (
        F.sum(offered * col("curve")[step]) + PRIOR_UNITS
    )
    by_warehouse = join_null_safe(unit_totals, category_curves, ["category"]).groupBy(
        "warehouse_id"
    )
    warehouse_factors = materialize(by_warehouse.agg(factor.alias("local_factor")))
    return MarkdownResponse(overall_rates, category_curves, warehouse_factors)


def _as_map(rates: dict[int, float]) -> Column:
    entries = (lit(item) for entry in rates.items() for item in entry)
    return create_map(*entries).cast("map<int, double>")
