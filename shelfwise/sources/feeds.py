"""Deduplication and batching for feeds: incoming rows with a delivery ID and an arrival time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, struct

from shelfwise.functions.dates import moment
from shelfwise.schema import ARRIVAL_ORDER


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Return one row per delivery. Duplicates are exact, so they combine before the shuffle."""
    return feed.distinct()


def split_by_arrival_time(feed: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a feed by arrival time into up to ``max_batches`` of similar size, oldest first."""
    received_at = col("received_at")
    quantiles = [i / max_batches for i in range(1, max_batches)]
    boundaries = (
        feed.agg(percentile_approx(received_at, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for boundary in map(moment, sorted(set(boundaries or ()))):
        batches.append(feed.filter(received_at <= boundary))
        feed = feed.filter(received_at > boundary)
    return [*batches, feed]


def first_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _unpack_row_struct(
        df.groupBy(key).agg(F.min(_packed(df, key, order_cols)).alias("row")), df
    )


def last_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the last row per key, with nulls sorting first."""
    return _unpack_row_struct(
        df.groupBy(key).agg(F.max(_packed(df, key, order_cols)).alias("row")), df
    )


def _packed(df: DataFrame, key: str, order_cols: Sequence[str]) -> Column:
    return struct(
        *order_cols, *(name for name in df.columns if name not in (key, *order_cols))
    )


def _unpack_row_struct(packed_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return packed_df.select("*", "row.*").select(*source_df.columns)
