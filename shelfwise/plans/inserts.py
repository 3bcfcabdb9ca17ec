"""Append feed records to the ledger and order items tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, substring_index, when

from shelfwise.operators.id_blocks import build_id_bitmaps, exclude_ids
from shelfwise.operators.joins import filter_by_batch_keys
from shelfwise.quality.screening import (
    DUPLICATE_KEY,
    add_reasons,
    is_accepted,
    validate_rows,
)
from shelfwise.runtime.scratch import materialize
from shelfwise.runtime.session import fits_broadcast
from shelfwise.schema import (
    ARRIVAL_ORDER,
    LEDGER,
    LEDGER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
    Table,
)
from shelfwise.sources.database import LEDGER_BY_PRODUCT, Database, main_layout
from shelfwise.sources.feeds import deduplicate_deliveries, first_per_key
from shelfwise.sources.stored import REASONS, StoredTable
from shelfwise.sources.table_set import Tables, normalise_codes

INSERTED = "INSERTED"


def append_movements(database: Database, batch: DataFrame, parents: Tables) -> None:
    """Append a batch of the ledger feed. Batches must be applied in arrival order."""
    _append(database, LEDGER, batch, LEDGER_FEED, parents)
    if database[LEDGER_BY_PRODUCT].exists():
        database.sync_ledger_by_product()


def append_order_lines(
    database: Database,
    batch: DataFrame,
    parents: Tables,
    order_feed: DataFrame | None = None,
) -> None:
    """Append a batch of the order line feed. Batches must be applied in arrival order.

    Lines can arrive before their order, so orders in ``order_feed`` also satisfy the foreign key.
    """
    if order_feed is not None:
        order_ids = parents.orders.select("order_id").union(
            order_feed.select("order_id").distinct()
        )
        parents = parents.replacing(
            ORDERS, filter_by_batch_keys(order_ids, batch, "order_id").distinct()
        )
    _append(database, ORDER_ITEMS, batch, ORDER_ITEM_FEED, parents)


def delivery_outcomes(
    target: StoredTable, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Return every feed record processed for the table, with its ``outcome``.

    The outcome is INSERTED or the first rejection reason's code; ``names`` maps reasons to aliases.
    """
    first_reason = coalesce(col(REASONS.name)[0], lit(INSERTED))
    return (
        target.appended()
        .withColumn("outcome", first_reason)
        .replace(dict(names or {}), subset=["outcome"])
        .withColumn("outcome", substring_index("outcome", ":", 1))
    )


def _append(
    database: Database, table: Table, batch: DataFrame, feed: Table, parents: Tables
) -> None:
    """Validate unprocessed feed records and write accepted and rejected rows in one commit.

    The first valid record for each key is inserted, unless the key already exists in the table.
    """
    target, key = database[table], table.key
    new_records = deduplicate_deliveries(batch)
    if target.changes():
        processed = filter_by_batch_keys(target.appended(), batch, "feed_id")
        new_records = new_records.join(processed, "feed_id", "left_anti")
    validated = materialize(validate_rows(new_records, feed, parents, key))

    ids_to_insert = (
        first_per_key(validated.filter(is_accepted()).select(key, *ARRIVAL_ORDER), key)
        .transform(_exclude_existing_keys, target.read(), batch, key)
        .select("feed_id", lit(True).alias("wins"))
    )
    flagged = add_reasons(
        validated.join(ids_to_insert, "feed_id", "left"),
        when(is_accepted() & isnull("wins"), DUPLICATE_KEY),
    )
    normalised = normalise_codes(flagged.drop("wins"), table, is_accepted())
    target.append(main_layout(table).completed(normalised))


def _exclude_existing_keys(
    offers: DataFrame, stored: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Return the batch's candidate rows, one per key, whose key is not already in ``stored``."""
    if fits_broadcast(batch):
        return offers.join(filter_by_batch_keys(stored, batch, key), key, "left_anti")
    return exclude_ids(offers, key, build_id_bitmaps(stored, key))
