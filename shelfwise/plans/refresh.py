"""Incremental refresh of materialized reports.

New rows are first deduplicated and appended to a change log. A report then applies each
unprocessed log commit and labels its own write with that commit's id, so a repeated or resumed
refresh never double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from shelfwise.baskets.contents import (
    get_basket_lines,
    sum_pair_frequencies,
    build_baskets,
)
from shelfwise.operators.groups import generate_incremental_pairs
from shelfwise.operators.joins import lookup_join, filter_by_batch_keys
from shelfwise.runtime.scratch import materialize
from shelfwise.sales.daily import (
    DAILY_TOTAL_COLUMNS,
    KPI_COLUMNS,
    compute_daily_totals,
    with_kpis,
)
from shelfwise.schema import Table
from shelfwise.sources.feeds import first_per_key
from shelfwise.sources.stored import KeyedTable, StoredTable
from shelfwise.sources.table_set import normalise_codes

HISTORY = "history"
_PAIR_KEYS = ("product_a", "product_b")


def select_new_rows(existing: DataFrame, batch: DataFrame, table: Table) -> DataFrame:
    """Return the batch's first record for each non-null key not in ``existing``, without validation."""
    key = table.key
    deduplicated = first_per_key(batch.filter(isnotnull(key)), key)
    new_records = deduplicated.join(
        filter_by_batch_keys(existing.select(key), batch, key), key, "left_anti"
    )
    return normalise_codes(new_records.select(*table.columns), table)


def append_new_rows(
    change_log: StoredTable, history: DataFrame, batch: DataFrame, table: Table
) -> None:
    """Append the batch's first record for each key not already in the history or the change log."""
    existing_keys = history.select(table.key)
    if change_log.exists():
        existing_keys = existing_keys.union(change_log.read().select(table.key))
    change_log.append(select_new_rows(existing_keys, batch, table))


class DailyDashboard:
    """Daily KPIs, stored with the totals needed to recompute them.

    The table has one row per day, so a full overwrite is cheap. It corrects both the days with
    late-arriving data and the moving averages that follow them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path)

    def fold_in(self, movements: DataFrame, products: DataFrame, label: str) -> None:
        """Add movements to the dashboard, unless a batch with this label was already applied."""
        if self._table.labelled(label):
            return
        totals = compute_daily_totals(movements, products)
        if self._table.exists():
            totals = (
                totals.unionByName(self._table.read().select(*totals.columns))
                .groupBy("report_date")
                .agg(*(F.sum(name).alias(name) for name in DAILY_TOTAL_COLUMNS))
            )
        self._table.replace(with_kpis(totals), label)

    def refresh(
        self, history: DataFrame, change_log: StoredTable, products: DataFrame
    ) -> None:
        """Apply new movements from the change log. The history is read on the first call only."""
        self.fold_in(history, products, HISTORY)
        for commit in change_log.changes():
            self.fold_in(change_log.read_commits([commit]), products, commit.id)

    def read(self) -> DataFrame:
        return self._table.read().select(*KPI_COLUMNS)


class PairCounts:
    """The ``frequency`` of each product pair, and how much of it was ``added`` by refreshes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _PAIR_KEYS)

    def refresh(
        self, history: DataFrame, change_log: StoredTable, products: DataFrame
    ) -> None:
        """Apply new order lines from the change log, generating pairs only for affected orders."""
        if not self._table.exists():
            pairs = build_baskets(history, products).pairs()
            counts = sum_pair_frequencies(pairs).toDF(*_PAIR_KEYS, "frequency")
            self._table.replace(
                counts.withColumn("added", lit(0).cast("long")), HISTORY
            )
        commits = change_log.changes()
        for index, commit in enumerate(commits):
            if self._table.has(commit.id):
                continue
            existing_lines = (
                history.unionByName(change_log.read_commits(commits[:index]))
                if index
                else history
            )
            self._add(
                _pair_frequency_deltas(
                    existing_lines, change_log.read_commits([commit]), products
                ),
                commit.id,
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, deltas: DataFrame, label: str) -> None:
        deltas = materialize(deltas)
        join_keys = list(_PAIR_KEYS)
        current_counts = self._table.read_keys(deltas)
        updated_counts = (
            (coalesce(name, lit(0)) + col("gain")).alias(name)
            for name in ("frequency", "added")
        )
        self._table.upsert(
            deltas.join(current_counts, join_keys, "left").select(
                *join_keys, *updated_counts
            ),
            label,
        )


def _pair_frequency_deltas(
    existing_lines: DataFrame, new_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the increase in each product pair's frequency caused by the new order lines."""
    affected_orders = new_lines.select("order_id").distinct()
    affected_lines = materialize(
        lookup_join(
            existing_lines,
            affected_orders,
            "order_id",
            "left_semi",
            spread_by="order_item_id",
        )
    )
    existing_items, new_items = (
        get_basket_lines(lines, products) for lines in (affected_lines, new_lines)
    )
    return sum_pair_frequencies(
        generate_incremental_pairs(existing_items, new_items, "order_id", "product_id")
    ).toDF(*_PAIR_KEYS, "gain")
