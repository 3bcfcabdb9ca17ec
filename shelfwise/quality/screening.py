"""Row-level validation that records each row's rejection ``reasons``.

``reasons`` is null for a valid row. Otherwise it lists codes such as ``NULL_KEY``, suffixed with
the column name where relevant, as in ``UNKNOWN_PARENT:product_id``. Stored tables quarantine
the flagged rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    split,
    when,
    xxhash64,
)

from shelfwise.functions.text import is_too_long
from shelfwise.operators.id_blocks import try_build_missing_id_bitmaps, with_membership
from shelfwise.operators.joins import SkewJoiner, filter_by_batch_keys
from shelfwise.operators.repeats import find_duplicate_candidates
from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.session import broadcast_limit, estimated_bytes, fits_broadcast
from shelfwise.schema import Check, Table
from shelfwise.sources.stored import REASONS
from shelfwise.sources.table_set import Tables

NULL_KEY = "NULL_KEY"
DUPLICATE_KEY = "DUPLICATE_KEY"
DUPLICATE_VALUE = "DUPLICATE_VALUE"
UNKNOWN_PARENT = "UNKNOWN_PARENT"
TOO_LONG = "TOO_LONG"


def violates_check(check: Check) -> Column:
    return ~expr(check.condition)


def is_accepted() -> Column:
    return col(REASONS.name).isNull()


def add_reasons(df: DataFrame, *reasons: Column) -> DataFrame:
    """Append the non-null reason codes to each row's ``reasons``."""
    existing = [REASONS.name] if REASONS.name in df.columns else []
    has_reasons = reduce(or_, map(isnotnull, (*existing, *reasons)), lit(False))
    reasons_csv = concat_ws(",", *existing, *reasons)
    return df.withColumn(REASONS.name, when(has_reasons, split(reasons_csv, ",")))


def validate_rows(df: DataFrame, table: Table, parents: Tables, key: str) -> DataFrame:
    """Flag rows with a null ``key`` or a foreign key, length or check constraint violation."""
    validated = df
    reasons = [when(isnull(key), NULL_KEY)]
    joiner = SkewJoiner(
        df, *(field.name for field in table.foreign_keys), spread_by=table.key
    )
    for field in table.foreign_keys:
        parent_keys = parents[field.parent].select(
            col(field.parent.key).alias(field.name)
        )
        flag_col = f"_matched_{field.name}"
        if (orphans := _try_find_orphan_keys(df, parent_keys, field.name)) is not None:
            validated = with_membership(validated, field.name, orphans, flag_col)
            is_orphan = col(flag_col)
        else:
            parent_keys = _prepare_join_keys(df, parent_keys, field.name).withColumn(
                flag_col, lit(True)
            )
            validated = joiner.join(validated, parent_keys, field.name, "left")
            is_orphan = col(field.name).isNotNull() & isnull(flag_col)
        reasons.append(when(is_orphan, f"{UNKNOWN_PARENT}:{field.name}"))
    for field in table.bounded_texts:
        too_long = is_too_long(field.name, field.max_length)
        reasons.append(when(too_long, f"{TOO_LONG}:{field.name}"))
    reasons.extend(when(violates_check(check), check.reason) for check in table.checks)
    return add_reasons(validated, *reasons).select(*df.columns, REASONS.name)


def validate_table(df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Validate a full table, flagging uniqueness violations as well as row-level ones.

    Among duplicates in a unique column (nulls included), only the row with the lowest key passes.
    Rows with a duplicate primary key are all flagged, since the correct one can't be determined.
    """
    key = col(table.key)
    validated = validate_rows(df, table, parents, table.key)

    def flag_duplicates(
        value: Column, source: DataFrame, is_invalid: Column, reason: str
    ) -> DataFrame:
        temp_cols = {"_value": value, "_content": xxhash64(*df.columns)}
        joiner = SkewJoiner(df.withColumns(temp_cols), "_value", spread_by="_content")
        duplicates = _find_duplicate_values(source, value, key)
        joined = joiner.join(
            validated.withColumns(temp_cols), duplicates, "_value", "left"
        )
        return add_reasons(joined, when(is_invalid, reason)).select(*validated.columns)

    for field in table.fields:
        if field.unique:
            null_safe_value = coalesce(concat(lit("="), field.name), lit(""))
            reason = f"{DUPLICATE_VALUE}:{field.name}"
            validated = flag_duplicates(
                null_safe_value, df, key > col("_first_key"), reason
            )
    candidates = find_duplicate_candidates(df, table.key)
    return flag_duplicates(key, candidates, isnotnull("_first_key"), DUPLICATE_KEY)


def _try_find_orphan_keys(
    df: DataFrame, parent_keys: DataFrame, key: str
) -> DataFrame | None:
    """Return bitmaps of orphan keys, or None if the caller should fall back to a join.

    Orphans are rare, so when both tables are large, listing them avoids shuffling ``df``.
    """
    limit = broadcast_limit(df.sparkSession)
    if limit <= 0 or fits_broadcast(df) or estimated_bytes(parent_keys) <= limit / 4:
        return None
    return try_build_missing_id_bitmaps(df, parent_keys, key)


def _prepare_join_keys(df: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    if fits_broadcast(df):
        return (
            parent_keys
            if fits_broadcast(parent_keys)
            else filter_by_batch_keys(parent_keys, df, key)
        )
    return (
        materialize(parent_keys)
        if _size_may_be_underestimated(parent_keys)
        else parent_keys
    )


def _size_may_be_underestimated(keys: DataFrame) -> bool:
    """Return whether ``keys`` could be too large to broadcast although its estimate fits.

    Spark estimates a column's share of a file from its data type, which can be far too low.
    """
    limit = broadcast_limit(keys.sparkSession)
    return limit / 4 < estimated_bytes(keys) <= limit


def _find_duplicate_values(df: DataFrame, value: Column, key: Column) -> DataFrame:
    """Return each duplicated ``_value`` with its lowest key as ``_first_key``."""
    duplicates = (
        df.groupBy(value.alias("_value"))
        .agg(when(count("*") > 1, F.min(key)).alias("_first_key"))
        .dropna()
    )
    # Duplicates are rare. Materializing gives Spark their actual size, avoiding a table shuffle.
    return duplicates if fits_broadcast(duplicates) else materialize(duplicates)
