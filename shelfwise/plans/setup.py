"""Load a set of source tables into a database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit

from shelfwise.operators.joins import union_all
from shelfwise.quality.screening import is_accepted, validate_table
from shelfwise.runtime.concurrency import map_concurrently
from shelfwise.runtime.filesystem import HadoopPath
from shelfwise.runtime.sizing import bounded_tasks
from shelfwise.schema import DEPENDENCY_LEVELS, TABLES, Table
from shelfwise.sources.database import Database
from shelfwise.sources.stored import REASONS, compute_input_label
from shelfwise.sources.table_set import Tables, normalise_codes
from shelfwise.sources.tables import load_tables, table_path


class ConstraintError(Exception):
    """Raised when a table violates a constraint in strict mode."""


def store_tables(tables: Tables, database: Database, *, strict: bool = False) -> None:
    """Overwrite the database's tables with ``tables``, unmodified.

    With ``strict``, any constraint violation raises ``ConstraintError`` before anything is written.
    """
    if strict:
        violations = violation_counts(tables).orderBy("table_name", "reason").collect()
        if violations:
            messages = (
                f"{row.table_name} {row.reason} in {row.row_count} rows"
                for row in violations
            )
            raise ConstraintError("nothing was stored: " + "; ".join(messages))
    map_concurrently(
        database.spark, lambda table: database.replace(table, tables[table]), TABLES
    )


def violation_counts(tables: Tables) -> DataFrame:
    """Return one row per violated constraint, with the number of rows that violate it."""
    violations = union_all(
        validate_table(tables[table], table, tables).select(
            lit(table.name).alias("table_name"), explode(REASONS.name).alias("reason")
        )
        for table in TABLES
    )
    return violations.groupBy("table_name", "reason").agg(count("*").alias("row_count"))


def setup_database(source_dir: str, database: Database) -> None:
    """Build a database that satisfies all constraints from unvalidated raw tables.

    Parent tables are written first and child tables are validated against them, so the orders of
    a rejected customer are rejected too. Each rejected row is quarantined once, with all its
    rejection reasons. Tables already built from the same input are skipped.
    """
    spark = database.spark
    raw = load_tables(spark, source_dir, clean=False)
    stored = database.tables()
    input_paths = (HadoopPath(spark, table_path(source_dir, table)) for table in TABLES)
    label = compute_input_label(*(path.signature() for path in input_paths))

    def build_table(table: Table) -> None:
        if not database[table].has(label):
            validated = normalise_codes(
                validate_table(raw[table], table, stored), table, is_accepted()
            )
            database.arrange(table, validated, label, sized_like=raw[table])

    with bounded_tasks(*(raw[table] for table in TABLES)):
        for level in DEPENDENCY_LEVELS:
            map_concurrently(spark, build_table, level)
        database.sync_ledger_by_product()


def setup_summary(raw: Tables, database: Database) -> DataFrame:
    """Return the number of rows read, stored and rejected for each table."""

    def summarise_table(table: Table) -> DataFrame:
        datasets = {
            "rows_read": raw[table],
            "rows_stored": database[table].read(),
            "rows_rejected": database[table].rejected(),
        }
        tagged = union_all(
            df.select(lit(name).alias("part")) for name, df in datasets.items()
        )
        counts = (count_if(col("part") == name).alias(name) for name in datasets)
        return tagged.agg(lit(table.name).alias("table_name"), *counts)

    return union_all(map(summarise_table, TABLES))
