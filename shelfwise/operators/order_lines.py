"""Skew-aware joins from order lines to orders and products."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.operators.joins import SkewJoiner


def join_order_lines(
    order_items: DataFrame,
    orders: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Inner join order lines to ``orders`` and ``products``, whichever are provided.

    Pass ``orders`` and ``products`` already filtered and pruned to the required columns. Hot
    keys, such as very large orders or best sellers, are salted across many tasks.
    """
    optional_lookups = (("order_id", orders), ("product_id", products))
    lookups = {key: lookup for key, lookup in optional_lookups if lookup is not None}
    joiner = SkewJoiner(order_items, *lookups, spread_by="order_item_id")
    lines = order_items
    for key, lookup in lookups.items():
        lines = joiner.join(lines, lookup, key)
    return lines
