"""XYZ classification of products by demand variability, typically paired with ABC analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from shelfwise.functions.codes import is_sale
from shelfwise.functions.dates import DateLike, day, days_between, start_of_day
from shelfwise.functions.money import integer_divide
from shelfwise.operators.movements import (
    filter_by_date_range,
    movement_day,
    sum_units_by_product,
)

# Inclusive upper bounds on the coefficient of variation for classes X and Y.
X_LIMIT = Fraction(1, 2)
Y_LIMIT = Fraction(1)


def xyz_classification(
    ledger: DataFrame, products: DataFrame, end: DateLike, weeks: int = 52
) -> DataFrame:
    """Classify products sold in the ``weeks`` through ``end`` by coefficient of variation.

    The coefficient is the standard deviation of weekly units divided by their mean, counting weeks
    without sales as 0. Stable X products need little safety stock; volatile Z products need more.
    """
    movements = filter_by_date_range(
        ledger, start_of_day(day(end) + 1 - 7 * weeks), start_of_day(day(end) + 1)
    )
    week = integer_divide(days_between("transaction_date", day(end)), lit(7))
    units = col("gross_units").cast("decimal(18,0)")
    total = col("units_sold")
    total_squared = total.cast("decimal(18,0)") * total
    # Variance scaled by weeks**2. This form needs no rows for weeks without sales.
    scaled_variance = col("squares") * weeks - total_squared

    def is_within(threshold: Fraction) -> Column:
        return (
            scaled_variance * threshold.denominator**2
            <= total_squared * threshold.numerator**2
        )

    xyz_class = (
        when(is_within(X_LIMIT), "X").when(is_within(Y_LIMIT), "Y").otherwise("Z")
    )
    return (
        sum_units_by_product(
            movements.filter(is_sale() & (movement_day() <= day(end))), week
        )
        .groupBy("product_id")
        .agg(
            F.sum("gross_units").alias("units_sold"),
            F.sum(units * units).alias("squares"),
        )
        .filter(total > 0)
        .join(products, "product_id", "left_semi")
        .withColumns(
            {"variation": sqrt(scaled_variance) / total, "xyz_class": xyz_class}
        )
        .drop("squares")
    )
