"""Data profiling metrics for reconciling loaded, stored and exported tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from shelfwise.functions.codes import normalize_code
from shelfwise.functions.columns import sum_or_zero
from shelfwise.operators.joins import join_null_safe
from shelfwise.schema import TEXT, Field, Table


def column_profile(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return each column's loaded type and counts of rows, nulls and unnormalized codes."""

    def profile_field(field: Field) -> Column:
        value = col(field.name)
        changed_count = (
            count_if(value != normalize_code(value)) if field.is_code else lit(0)
        )
        return struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(raw_df.schema[field.name].dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("null_count"),
            changed_count.cast("long").alias("changed_count"),
        )

    return raw_df.agg(array(*map(profile_field, table.fields)).alias("all")).select(
        inline("all")
    )


def table_profile(df: DataFrame, table: Table) -> DataFrame:
    """Return one row with the table's row count, key range and null cell count."""
    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        F.min(table.key).alias("min_id"),
        F.max(table.key).alias("max_id"),
        _null_cells(table),
    )


def copy_profile(copy_df: DataFrame, source_df: DataFrame, table: Table) -> DataFrame:
    """Count the copy's rows, null cells, text characters and rows with no match in the source."""
    text_cols = (field.name for field in table.fields if field.data_type == TEXT)
    join_cols = [table.key, *(name for name in table.columns if name != table.key)]
    unmatched_df = join_null_safe(
        copy_df.select(join_cols), source_df.select(join_cols), join_cols, "left_anti"
    )
    return copy_df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        _null_cells(table),
        _sum_across_columns(coalesce(length(name), lit(0)) for name in text_cols).alias(
            "text_chars"
        ),
    ).withColumn("differing_rows", unmatched_df.agg(count("*")).scalar())


def _null_cells(table: Table) -> Column:
    return _sum_across_columns(
        isnull(name).cast("int") for name in table.columns
    ).alias("null_cells")


def _sum_across_columns(exprs: Iterable[Column]) -> Column:
    return sum_or_zero(sum(exprs, lit(0)))
