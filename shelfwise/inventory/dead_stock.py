"""Dead stock reports: inventory with no recent sales at its location, and its value at cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, first, lit, when

from shelfwise.functions.codes import is_sale
from shelfwise.functions.dates import TimestampLike, days_before, days_between, moment
from shelfwise.functions.money import to_money
from shelfwise.inventory.positions import POSITION_KEY
from shelfwise.operators.joins import join_null_safe
from shelfwise.operators.movements import at_known_warehouses, gross_units, net_units

IDLE_DAYS = 90

# Grouping key for alerts: positions that match on these columns form one holding.
HOLDING_COLUMNS = ("product_name", "category", "location_name", "unit_cost")


def dead_stock_alerts(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    as_of: TimestampLike | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return holdings with stock but no sale in the ``idle_days`` before ``as_of`` (default: now).

    All movements are included, even those dated after ``as_of``. Stock that has never sold at its
    location is flagged immediately, and days are counted from the last movement of any type.
    """
    activity = aggregate_holding_activity(ledger, products, warehouses)
    return format_alerts(activity.filter(is_dead_stock(as_of, idle_days)), as_of)


def aggregate_holding_activity(
    ledger: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute ``units``, ``last_sale_at`` and ``last_movement_at`` per holding."""
    transaction_date = col("transaction_date")
    movements = ledger.select(
        *POSITION_KEY,
        net_units().alias("units"),
        when(is_sale(), transaction_date).alias("last_sale_at"),
        transaction_date.alias("last_movement_at"),
    )
    positions = merge_activity(movements, *POSITION_KEY)
    enriched_positions = at_known_warehouses(positions, warehouses).join(
        products, "product_id"
    )
    return merge_activity(enriched_positions, *HOLDING_COLUMNS)


def merge_activity(activity: DataFrame, *key_columns: str) -> DataFrame:
    """Aggregate activity into one row per key. The merge is associative and commutative."""
    return activity.groupBy(*key_columns).agg(
        F.sum("units").alias("units"),
        F.max("last_sale_at").alias("last_sale_at"),
        F.max("last_movement_at").alias("last_movement_at"),
    )


def is_dead_stock(as_of: TimestampLike | None, idle_days: int = IDLE_DAYS) -> Column:
    """Check whether an activity row has stock but no sale since ``idle_days`` before ``as_of``."""
    last_sale = col("last_sale_at")
    is_idle = last_sale.isNull() | (last_sale < days_before(moment(as_of), idle_days))
    return (col("units") > 0) & is_idle


def format_alerts(dead_holdings: DataFrame, as_of: TimestampLike | None) -> DataFrame:
    """Project holding activity to the alert report schema."""
    return dead_holdings.select(
        "product_name",
        "category",
        "location_name",
        col("units").alias("current_stock_quantity"),
        to_money(col("units") * col("unit_cost")).alias("frozen_cash_value"),
        days_between("last_movement_at", moment(as_of)).alias(
            "days_since_last_movement"
        ),
    )


def dead_stock_by_value(alerts: DataFrame) -> DataFrame:
    """Sort alerts by stock value descending, with null costs last."""
    return alerts.orderBy(desc("frozen_cash_value"))


def dead_stock_by_abc_class(alerts: DataFrame, abc_classes: DataFrame) -> DataFrame:
    """Aggregate alerts by location and ABC class; product names never sold anywhere are UNSOLD."""
    measures = ("alert_count", "stock_quantity", "frozen_cash_value")
    product_totals = alerts.groupBy("product_name", "location_name").agg(
        count("*").alias("alert_count"),
        F.sum("current_stock_quantity").alias("stock_quantity"),
        F.sum("frozen_cash_value").alias("frozen_cash_value"),
    )
    return (
        join_null_safe(product_totals, abc_classes, ["product_name"], "left")
        .groupBy(
            "location_name", coalesce("abc_class", lit("UNSOLD")).alias("abc_class")
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("frozen_cash_value", to_money("frozen_cash_value"))
    )


def dead_stock_transfers(
    ledger: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    as_of: TimestampLike | None = None,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Pair each dead stock position with the warehouse that recently sold the most of its product.

    The target is null if the product has no recent sales; ties go to the lowest warehouse id.
    """
    is_recent_sale = is_sale() & (
        col("transaction_date") >= days_before(moment(as_of), idle_days)
    )
    positions = ledger.groupBy(*POSITION_KEY).agg(
        F.sum(net_units()).alias("stock_quantity"),
        F.sum(when(is_recent_sale, coalesce(gross_units(), lit(0)))).alias(
            "recent_units"
        ),
    )
    stock = col("stock_quantity")
    recent_units = col("recent_units")
    sales_window = Window.partitionBy("product_id").orderBy(
        recent_units.desc(), "warehouse_id"
    )
    selling_warehouse_id = when(recent_units.isNotNull(), col("warehouse_id"))
    return (
        at_known_warehouses(positions, warehouses)
        .withColumn(
            "target_warehouse_id", first(selling_warehouse_id).over(sales_window)
        )
        .withColumn("target_units_sold", first(recent_units).over(sales_window))
        .filter((stock > 0) & recent_units.isNull())
        .join(products, "product_id")
        .select(
            *POSITION_KEY,
            stock,
            to_money(stock * col("unit_cost")).alias("frozen_cash_value"),
            "target_warehouse_id",
            "target_units_sold",
        )
    )
