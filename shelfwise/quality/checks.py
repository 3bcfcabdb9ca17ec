"""Data quality checks, one per constraint type. Each returns its violations, or no rows if valid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from shelfwise.functions.text import is_too_long, number_parse_error
from shelfwise.operators.joins import lookup_join, union_all
from shelfwise.operators.repeats import find_duplicate_candidates
from shelfwise.quality.screening import TOO_LONG, violates_check
from shelfwise.schema import (
    NON_NEGATIVE_PRICES,
    POSITIVE_QUANTITY,
    PRODUCT_FEED,
    TABLES,
    PRODUCT_DECIMAL_FIELDS,
    Field,
    Table,
)
from shelfwise.sources.feeds import deduplicate_deliveries
from shelfwise.sources.table_set import Tables


def check_primary_keys(
    tables: Tables, pending_inserts: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Return null or duplicate primary keys, including deduplicated ``pending_inserts`` rows."""

    def find_violations(table: Table) -> DataFrame:
        keys = tables[table].select(table.key)
        if pending_inserts and table in pending_inserts:
            incoming = deduplicate_deliveries(
                pending_inserts[table].select("feed_id", table.key)
            )
            keys = keys.unionByName(incoming.select(table.key))
        return (
            find_duplicate_candidates(keys, table.key)
            .groupBy(col(table.key).alias("key_value"))
            .agg(count("*").alias("row_count"))
            .filter(isnull("key_value") | (col("row_count") > 1))
            .select(lit(table.name).alias("table_name"), "*")
        )

    return union_all(map(find_violations, TABLES))


def check_unique_sku(products: DataFrame) -> DataFrame:
    """Return SKUs shared by multiple products. Multiple null SKUs also count as duplicates."""
    return (
        products.groupBy("sku")
        .agg(
            count("*").alias("product_count"),
            F.min("product_id").alias("first_product_id"),
            F.max("product_id").alias("last_product_id"),
        )
        .filter(col("product_count") > 1)
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return one row per foreign key reference with no parent row. Null references are valid."""

    def find_orphans(table: Table, field: Field) -> DataFrame:
        children = (
            tables[table].select(table.key, field.name).toDF("row_id", "missing_id")
        )
        parents = tables[field.parent].select(col(field.parent.key).alias("missing_id"))
        references = children.filter(isnotnull("missing_id"))
        unmatched = lookup_join(
            references, parents, "missing_id", "left_anti", spread_by="row_id"
        )
        return unmatched.select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            "row_id",
            "missing_id",
        )

    return union_all(
        find_orphans(table, field) for table in TABLES for field in table.foreign_keys
    )


def check_product_prices(products: DataFrame) -> DataFrame:
    """Return products with a negative price or cost."""
    violations = products.filter(violates_check(NON_NEGATIVE_PRICES))
    return violations.select("product_id", "sku", "unit_cost", "unit_price")


def check_item_quantities(order_items: DataFrame) -> DataFrame:
    """Return order lines with a quantity of zero or less."""
    violations = order_items.filter(violates_check(POSITIVE_QUANTITY))
    return violations.select("order_item_id", "order_id", "product_id", "quantity")


def check_column_bounds(
    tables: Tables, product_feed: DataFrame | None = None
) -> DataFrame:
    """Report strings over their maximum length and product feed numbers invalid for their type."""
    violations = [
        _unpivot_problems(tables[table], table)
        for table in TABLES
        if table.bounded_texts
    ]
    if product_feed is not None:
        parse_errors = {
            field.name: number_parse_error(field.name, field.data_type)
            for field in PRODUCT_DECIMAL_FIELDS
        }
        violations.append(
            _unpivot_problems(product_feed, PRODUCT_FEED, **parse_errors).distinct()
        )
    return union_all(violations)


def _unpivot_problems(df: DataFrame, table: Table, **problems: Column) -> DataFrame:
    for field in table.bounded_texts:
        problems[field.name] = when(is_too_long(field.name, field.max_length), TOO_LONG)
    return (
        df.withColumns(problems)
        .dropna(how="all", subset=list(problems))
        .unpivot(table.key, list(problems), "column_name", "problem")
        .filter(isnotnull("problem"))
        .select(
            lit(table.name).alias("table_name"),
            "column_name",
            col(table.key).alias("row_id"),
            "problem",
        )
    )
