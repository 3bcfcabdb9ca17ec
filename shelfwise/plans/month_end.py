"""Month-end close: apply all feeds to a database, publish the reports and compute control totals."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, shiftright
from pyspark.sql.types import DecimalType, IntegralType, StructField

from shelfwise import schema
from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import DateLike, TimestampLike
from shelfwise.functions.money import to_cents
from shelfwise.operators.joins import union_all
from shelfwise.plans import inserts, merges
from shelfwise.plans.publish import write_outputs
from shelfwise.plans.setup import setup_database
from shelfwise.plans.views import register_views, get_sql_report_readers
from shelfwise.runtime.concurrency import map_concurrently
from shelfwise.runtime.sizing import bounded_tasks
from shelfwise.sources.database import Database
from shelfwise.sources.table_set import Tables
from shelfwise.sources.tables import open_raw_tables
from shelfwise.sources.watchers import announced_together

# Parent tables are updated first; feeds within a stage are independent of each other.
_FEED_STAGES = (
    {
        schema.PRODUCT_FEED: merges.upsert_products,
        schema.ORDER_FEED: merges.merge_orders,
    },
    {
        schema.ORDER_ITEM_FEED: inserts.append_order_lines,
        schema.LEDGER_FEED: inserts.append_movements,
    },
)
# 64-bit integers are summed in chunks of this width, which avoids overflow for up to 2**41 rows.
_CHUNK_BITS = 22


def apply_feeds(database: Database, feeds: Tables) -> None:
    """Apply all four feeds, validating each against the state of the stored tables when it runs.

    Reruns are idempotent: records that were already applied or quarantined have no effect.
    Views on the database are refreshed once, at the end.
    """

    def apply_feed(step: tuple) -> None:
        feed, job = step
        job(database, feeds[feed], database.tables().pinned())

    spark = database.spark
    feed_dfs = (feeds[feed] for stage in _FEED_STAGES for feed in stage)
    merge_targets = (database[table] for table in (schema.PRODUCTS, schema.ORDERS))
    target_dfs = (table.read_commits(table.layers()) for table in merge_targets)
    with announced_together(spark, database.folder), bounded_tasks(
        *feed_dfs, *target_dfs
    ):
        for stage in _FEED_STAGES:
            map_concurrently(spark, apply_feed, stage.items())


def close_month(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    as_of: TimestampLike,
    category: str,
    start: DateLike,
    end: DateLike,
) -> dict[str, DataFrame]:
    """Build ``output_dir/database``, apply the feeds, and publish to ``output_dir/reports``.

    Views are registered before any feed is applied, and the reports are read through them. Returns
    the stored tables and published outputs, keyed by name.
    """
    database = Database(spark, f"{output_dir}/database")
    setup_database(source_dir, database)
    register_views(spark, database.tables(), as_of)
    apply_feeds(database, open_raw_tables(spark, source_dir))

    reports = get_sql_report_readers(spark, category, start, end)
    outputs = write_outputs(
        database, f"{output_dir}/reports", reports, as_of, category, start, end
    )
    tables = {table.name: database.read(table) for table in schema.TABLES}
    return tables | {name: output.read() for name, output in outputs.items()}


def control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count and exact sum of integer and decimal columns, including ids."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        column_sums = (
            _exact_sum(field).cast(DecimalType(32, 2))
            for field in df.schema
            if isinstance(field.dataType, IntegralType | DecimalType)
        )
        return df.agg(
            lit(name).alias("object_name"),
            count("*").alias("row_count"),
            sum(column_sums, lit(0)).cast(DecimalType(38, 2)).alias("control_total"),
        )

    return union_all(compute_totals(name, df) for name, df in datasets.items())


def _exact_sum(field: StructField) -> Column:
    """Sum a column, using integer arithmetic where possible to avoid a BigDecimal per row."""
    column = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return _overflow_safe_sum(column.cast("long"))
    if data_type.scale == 2 and data_type.precision <= 14:
        return _overflow_safe_sum(to_cents(column)) * lit(Decimal("0.01"))
    return sum_or_zero(column.cast(DecimalType(22, 2)))


def _overflow_safe_sum(column: Column) -> Column:
    """Sum 64-bit integers into a decimal, even if the total exceeds the 64-bit range."""
    base = 1 << _CHUNK_BITS
    total = sum_or_zero(shiftright(column, 2 * _CHUNK_BITS))
    for shift in (_CHUNK_BITS, 0):
        chunk = shiftright(column, shift).bitwiseAND(base - 1)
        total = total.cast(DecimalType(26, 0)) * base + sum_or_zero(chunk)
    return total.cast(DecimalType(32, 0))
