"""Upsert full-row feed records into the orders and products tables.

Each stored row tracks its source feed record and is replaced only by a newer one, so replaying
a batch is idempotent. Only changed rows are written, in the same commit as the batch's
rejected records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, struct, when
from pyspark.sql.types import StructField, StructType

from shelfwise.functions.text import number_parse_error, parse_number
from shelfwise.operators.joins import lookup_join, filter_by_batch_keys
from shelfwise.operators.ranking import assign_identity
from shelfwise.quality.screening import (
    add_reasons,
    violates_check,
    is_accepted,
    validate_rows,
)
from shelfwise.runtime.scratch import materialize
from shelfwise.schema import (
    ARRIVAL_ORDER,
    ORDER_FEED,
    ORDERS,
    PRODUCT_FEED,
    PRODUCTS,
    PRODUCT_DECIMAL_FIELDS,
    Table,
)
from shelfwise.sources.database import Database
from shelfwise.sources.feeds import deduplicate_deliveries, last_per_key
from shelfwise.sources.stored import REASONS, KeyedTable, StoredTable
from shelfwise.sources.table_set import Tables, normalise_codes
from shelfwise.sources.tables import apply_defaults

KEPT = "KEPT"
UPDATED = "UPDATED"
INSERTED = "INSERTED"
ORDER_VERSION = ("changed_at", "feed_id")


def merge_orders(database: Database, batch: DataFrame, parents: Tables) -> None:
    """Merge a batch of the order feed. Batches may be applied in any order."""
    orders = database[ORDERS]
    validated = materialize(
        validate_rows(
            _deduplicate_with_raw_copy(batch), ORDER_FEED, parents, ORDERS.key
        )
    )
    changes = get_order_upserts(orders, validated.filter(is_accepted())).drop(
        "previous"
    )
    _commit(orders, changes, validated, ORDER_FEED)


def get_order_upserts(orders: KeyedTable, versions: DataFrame) -> DataFrame:
    """Return the latest incoming version of each order, if it is newer than any stored version.

    The ``previous`` column holds the version being replaced, if any.
    """
    incoming = versions.select(*ORDER_FEED.columns)
    current = orders.read_keys(incoming).select(
        "order_id",
        struct(*ORDERS.columns).alias("previous"),
        *_stored_version_and_origin(ORDER_VERSION),
    )
    latest = last_per_key(incoming, "order_id", ORDER_VERSION).join(
        current, "order_id", "left"
    )
    return normalise_codes(
        _filter_newer_versions(latest, ORDER_VERSION).fillna({"origin": INSERTED}),
        ORDERS,
    )


def upsert_products(database: Database, batch: DataFrame, parents: Tables) -> None:
    """Upsert a price list batch into products, using the latest valid record for each exact SKU.

    Every product with a matching SKU is updated. New SKUs are assigned the next available product
    ids, in arrival order.
    """
    products = database[PRODUCTS]
    existing = products.read()
    validated = materialize(validate_price_list(batch, parents))
    value_columns = [name for name in PRODUCTS.columns if name != PRODUCTS.key]
    latest = last_per_key(
        validated.filter(is_accepted()).select(*ARRIVAL_ORDER, *value_columns), "sku"
    )

    current = existing.select(
        "product_id", "sku", *_stored_version_and_origin(ARRIVAL_ORDER)
    )
    updates = _filter_newer_versions(
        lookup_join(current, latest, "sku", spread_by="product_id"), ARRIVAL_ORDER
    )

    existing_skus = filter_by_batch_keys(
        existing.select("sku").distinct(), validated, "sku"
    )
    next_id = (existing.agg(F.max("product_id")).first()[0] or 0) + 1
    inserts = assign_identity(
        latest.join(existing_skus, "sku", "left_anti"),
        "product_id",
        ARRIVAL_ORDER,
        next_id,
    )
    changes = updates.unionByName(inserts.withColumn("origin", lit(INSERTED)))
    _commit(products, changes, validated, PRODUCT_FEED)


def read_with_origin(database: Database, table: Table) -> DataFrame:
    """Read a merged table, marking each row KEPT, UPDATED or INSERTED since the last full load."""
    origin = coalesce("origin", lit(KEPT)).alias("origin")
    return database[table].read().select(*table.columns, origin)


def rejected_deliveries(target: StoredTable, feed: Table) -> DataFrame:
    """Return the raw feed records rejected by merges into a table, with their rejection reasons."""
    quarantined = target.rejected(StructType([StructField("delivery", feed.struct)]))
    return quarantined.filter(isnotnull("delivery")).select("delivery.*", REASONS.name)


def validate_price_list(batch: DataFrame, parents: Tables) -> DataFrame:
    """Deduplicate price list records, parse their numeric fields and add rejection ``reasons``."""
    validated = validate_rows(
        _deduplicate_with_raw_copy(batch), PRODUCT_FEED, parents, "sku"
    )
    parse_errors = (
        concat(number_parse_error(field.name, field.data_type), lit(f":{field.name}"))
        for field in PRODUCT_DECIMAL_FIELDS
    )
    parsed = add_reasons(validated, *parse_errors).withColumns(
        {
            field.name: parse_number(field.name, field.data_type)
            for field in PRODUCT_DECIMAL_FIELDS
        }
    )
    failed_checks = (
        when(violates_check(check), check.reason) for check in PRODUCTS.checks
    )
    return apply_defaults(add_reasons(parsed, *failed_checks), PRODUCTS)


def _deduplicate_with_raw_copy(batch: DataFrame) -> DataFrame:
    """Deduplicate feed records and attach a raw copy of each for the quarantine."""
    return deduplicate_deliveries(batch).withColumn("delivery", struct(*batch.columns))


def _stored_version_and_origin(version_columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a stored row's version (all null if never set by a feed) and its post-update origin."""
    return (
        struct(*version_columns).alias("stored_version"),
        coalesce("origin", lit(UPDATED)).alias("origin"),
    )


def _filter_newer_versions(
    candidates: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    stored_version = col("stored_version")
    return candidates.filter(
        stored_version.isNull() | (struct(*version_columns) > stored_version)
    ).drop("stored_version")


def _commit(
    target: KeyedTable, changes: DataFrame, validated: DataFrame, feed: Table
) -> None:
    rejected = validated.filter(~is_accepted())
    if target.changes():
        rejected = rejected.join(
            rejected_deliveries(target, feed), "feed_id", "left_anti"
        )
    quarantined = rejected.select("delivery", REASONS.name)
    target.upsert(changes.unionByName(quarantined, allowMissingColumns=True))
