"""Reorder alerts for stock projected to run out within the supplier's lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfwise.functions.codes import is_sale
from shelfwise.functions.dates import TimestampLike, days_before, moment
from shelfwise.functions.money import integer_divide
from shelfwise.inventory.positions import POSITION_KEY
from shelfwise.operators.joins import broadcast_if_tiny
from shelfwise.operators.movements import (
    at_known_warehouses,
    filter_by_date_range,
    gross_units,
    net_units,
)

SALES_RATE_DAYS = 90


def reorder_alerts(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    suppliers: DataFrame,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Return positions whose stock on hand is below projected lead time demand.

    Demand is projected from the sales rate of the last 90 days and rounded up to whole units.
    Products whose supplier has no positive lead time are excluded.
    """
    as_of_ts = moment(as_of)
    is_recent_sale = is_sale() & (
        col("transaction_date") >= days_before(as_of_ts, SALES_RATE_DAYS)
    )
    units_sold = col("sold_90d")
    lead_time = col("lead_time_days")
    active_positions = (
        filter_by_date_range(ledger, last=as_of_ts)
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum(net_units()).alias("on_hand"),
            F.sum(when(is_recent_sale, gross_units())).alias("sold_90d"),
        )
        .filter(units_sold > 0)
    )
    demand = integer_divide(
        units_sold * lead_time + (SALES_RATE_DAYS - 1), lit(SALES_RATE_DAYS)
    )
    return (
        at_known_warehouses(active_positions, warehouses)
        .join(products, "product_id")
        .join(broadcast_if_tiny(suppliers.filter(lead_time > 0)), "supplier_id")
        .select(
            *POSITION_KEY,
            "supplier_id",
            "on_hand",
            units_sold,
            demand.alias("lead_time_demand"),
        )
        .withColumn("shortfall", col("lead_time_demand") - col("on_hand"))
        .filter(col("shortfall") > 0)
    )
