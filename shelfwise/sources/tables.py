"""Read the declared tables from a folder of ``<table>.parquet`` datasets or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfwise import schema
from shelfwise.runtime.concurrency import map_concurrently
from shelfwise.runtime.filesystem import HadoopPath
from shelfwise.schema import Table
from shelfwise.sources.database import Database
from shelfwise.sources.table_set import SourceError, Tables


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_files(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the raw Parquet data of a table or feed with its declared schema."""
    path = table_path(folder, table)
    if not HadoopPath(spark, path).exists():
        raise SourceError(f"table {table.name} is missing: there is no {path}")
    return spark.read.schema(table.struct).parquet(path)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the current table from the database in ``folder``, falling back to Parquet files."""
    database = Database(spark, folder)
    return (
        database.read(table)
        if database[table].exists()
        else read_files(spark, folder, table)
    )


def open_raw_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazily open a folder's raw tables and feeds. Unused ones need not exist."""
    return Tables(lambda table: read_table(spark, folder, table)).pinned()


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a folder's tables with normalised codes, as the reports expect."""
    return open_raw_tables(spark, folder).with_clean_codes()


def load_tables(spark: SparkSession, folder: str, *, clean: bool = True) -> Tables:
    """Load all eight tables from an externally supplied folder, validating them up front.

    A missing table or key column raises ``SourceError``. Any other missing column is filled with
    its default, or null. Codes are normalised unless ``clean`` is false.
    """

    def load_table(table: Table) -> DataFrame:
        df = read_files(spark, folder, table)
        source_columns = {
            name.lower()
            for name in spark.read.parquet(table_path(folder, table)).columns
        }
        if table.key not in source_columns:
            raise SourceError(
                f"table {table.name} in {folder} lacks its key column {table.key}"
            )
        columns_to_fill = [
            field.name
            for field in table.fields
            if field.default is not None and field.name not in source_columns
        ]
        return apply_defaults(df.drop(*columns_to_fill), table).select(*table.columns)

    dfs_by_table = dict(
        zip(schema.TABLES, map_concurrently(spark, load_table, schema.TABLES))
    )
    tables = Tables(dfs_by_table.__getitem__)
    return tables.with_clean_codes() if clean else tables


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Fill omitted values with their declared defaults, preserving explicit nulls.

    A value is omitted if its column is absent, or if a ``<column>_sent`` flag is false.
    """
    for field in table.fields:
        if field.default is None:
            continue
        if field.name not in df.columns:
            df = df.withColumn(field.name, lit(field.default))
        elif f"{field.name}_sent" in df.columns:
            default_if_omitted = when(~col(f"{field.name}_sent"), field.default)
            df = df.withColumn(
                field.name, default_if_omitted.otherwise(col(field.name))
            )
    return df
