"""Reports that compare suppliers by return rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from shelfwise.functions.codes import category_code, is_return, is_sale
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.money import from_cents, to_money, ratio, to_cents
from shelfwise.operators.joins import broadcast_if_tiny, join_null_safe
from shelfwise.operators.movements import gross_units, net_units
from shelfwise.runtime.scratch import materialize


def supplier_performance(
    suppliers: DataFrame, products: DataFrame, ledger: DataFrame, min_units: int = 50
) -> DataFrame:
    """Count products with movements, units sold and units returned per supplier name.

    Only suppliers with more than ``min_units`` sold are included. The return rate is rounded to
    a whole percentage: 9 of 70 is 13.00.
    """
    sold = col("total_units_sold")
    return (
        _aggregate_sales_and_returns(ledger, net_units())
        .join(products, "product_id")
        .join(broadcast_if_tiny(suppliers), "supplier_id")
        .groupBy("supplier_name")
        .agg(
            count("*").alias("products_supplied"),
            F.abs(F.sum("sold")).alias("total_units_sold"),
            F.sum("returned").alias("total_units_returned"),
        )
        .filter(sold > min_units)
        .withColumn(
            "return_rate_percent", to_money(ratio("total_units_returned", sold) * 100)
        )
    )


def supplier_scorecard(
    suppliers: DataFrame, products: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute each supplier's profit net of returns, and the returns expected from its sales.

    ``expected_returns`` applies each category's overall return rate to the supplier's sales in
    that category. This adjusts for category mix, so clothing isn't compared with stationery.
    """
    sold, returned = col("sold"), col("returned")
    margin_cents = to_cents("unit_price") - to_cents("unit_cost")
    totals = materialize(
        products.join(
            _aggregate_sales_and_returns(ledger, gross_units()), "product_id", "left"
        )
        .groupBy("supplier_id", category_code())
        .agg(
            count("*").alias("products"),
            F.sum(sold).alias("sold"),
            F.sum(returned).alias("returned"),
            F.sum((sold - returned) * margin_cents).alias("profit_cents"),
        )
    )
    rates = totals.groupBy("category").agg(
        try_divide(F.sum(returned), F.sum(sold)).alias("rate")
    )
    return (
        suppliers.join(
            join_null_safe(totals, rates, ["category"]), "supplier_id", "left"
        )
        .groupBy("supplier_id", "supplier_name")
        .agg(
            sum_or_zero("products").alias("product_count"),
            sum_or_zero(sold).alias("units_sold"),
            sum_or_zero(returned).alias("units_returned"),
            from_cents(sum_or_zero("profit_cents")).alias("net_profit"),
            sum_or_zero(sold * col("rate")).alias("expected_returns"),
        )
    )


def _aggregate_sales_and_returns(ledger: DataFrame, sale_units: Column) -> DataFrame:
    """Sum units sold and returned for each product that has a movement of any type."""
    return ledger.groupBy("product_id").agg(
        sum_or_zero(when(is_sale(), sale_units)).alias("sold"),
        sum_or_zero(when(is_return(), net_units())).alias("returned"),
    )
