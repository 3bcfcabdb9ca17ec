"""Table and feed schemas: columns, types, primary and foreign keys, length limits and checks.

These definitions drive loading, validation, storage and export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
PRICE = DecimalType(10, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. Case and trailing spaces are ignored in code columns (``is_code``)."""

    name: str
    data_type: DataType
    max_length: int | None = None
    parent: Table | None = None
    unique: bool = False
    is_code: bool = False
    default: bool | None = None


@dataclass(frozen=True)
class Check:
    """A SQL CHECK constraint. A row fails only if the condition is false; null passes."""

    reason: str
    condition: str


@dataclass(frozen=True)
class Table:
    """A table or feed definition. The first column is the key."""

    name: str
    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent is not None]

    @property
    def bounded_texts(self) -> list[Field]:
        return [field for field in self.fields if field.max_length is not None]


NON_NEGATIVE_PRICES = Check("NEGATIVE_PRICE", "unit_cost >= 0 AND unit_price >= 0")
POSITIVE_QUANTITY = Check("BAD_QUANTITY", "quantity > 0")

SUPPLIERS = Table(
    "suppliers",
    (
        Field("supplier_id", ID),
        Field("supplier_name", TEXT, max_length=100),
        Field("country", TEXT, max_length=50),
        Field("lead_time_days", INTEGER),
    ),
)

BRANDS = Table(
    "brands",
    (
        Field("brand_id", ID),
        Field("brand_name", TEXT, max_length=50),
        Field("target_audience", TEXT, max_length=50),
    ),
)

WAREHOUSES = Table(
    "warehouses",
    (
        Field("warehouse_id", ID),
        Field("location_name", TEXT, max_length=50),
        Field("city", TEXT, max_length=50),
        Field("warehouse_type", TEXT, max_length=20),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        Field("first_name", TEXT, max_length=50),
        Field("last_name", TEXT, max_length=50),
        Field("segment", TEXT, max_length=20),
        Field("join_date", TIME),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID),
        Field("sku", TEXT, max_length=30, unique=True),
        Field("product_name", TEXT, max_length=100),
        Field("brand_id", ID, parent=BRANDS),
        Field("supplier_id", ID, parent=SUPPLIERS),
        Field("category", TEXT, max_length=50),
        Field("unit_cost", PRICE),
        Field("unit_price", PRICE),
        Field("weight_kg", DecimalType(5, 2)),
        Field("is_active", FLAG, default=True),
    ),
    checks=(NON_NEGATIVE_PRICES,),
)

ORDERS = Table(
    "store_orders",
    (
        Field("order_id", ID),
        Field("order_date", TIME),
        Field("customer_id", ID, parent=CUSTOMERS),
        Field("warehouse_id", ID),
        Field("total_amount", DecimalType(12, 2)),
        Field("status", TEXT, max_length=20, is_code=True),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", ID),
        Field("order_id", ID, parent=ORDERS),
        Field("product_id", ID, parent=PRODUCTS),
        Field("quantity", INTEGER),
        Field("final_price", PRICE),
    ),
    checks=(POSITIVE_QUANTITY,),
)

LEDGER = Table(
    "inventory_ledger",
    (
        Field("ledger_id", ID),
        Field("warehouse_id", ID, parent=WAREHOUSES),
        Field("product_id", ID, parent=PRODUCTS),
        Field("quantity_change", INTEGER),
        Field("transaction_type", TEXT, max_length=50, is_code=True),
        Field("transaction_date", TIME),
        Field("reference_id", ID),
    ),
)

# Tables in each level have foreign keys only to tables in earlier levels.
DEPENDENCY_LEVELS = (
    (SUPPLIERS, BRANDS, WAREHOUSES, CUSTOMERS),
    (PRODUCTS, ORDERS),
    (ORDER_ITEMS, LEDGER),
)
TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)

# The ingestion queue adds these to every delivery. Rows sharing a feed_id are exact duplicates.
DELIVERY_FIELDS = (Field("feed_id", ID), Field("received_at", TIME))
ARRIVAL_ORDER = ("received_at", "feed_id")

ORDER_FEED = Table(
    "order_feed", (*DELIVERY_FIELDS, Field("changed_at", TIME), *ORDERS.fields)
)

ORDER_ITEM_FEED = Table(
    "order_item_feed", (*DELIVERY_FIELDS, *ORDER_ITEMS.fields), ORDER_ITEMS.checks
)

LEDGER_FEED = Table("ledger_feed", (*DELIVERY_FIELDS, *LEDGER.fields))

PRODUCT_FEED = Table(
    "product_feed",
    (
        *DELIVERY_FIELDS,
        Field("sku", TEXT, max_length=30),
        Field("product_name", TEXT, max_length=100),
        Field("brand_id", ID, parent=BRANDS),
        Field("supplier_id", ID, parent=SUPPLIERS),
        Field("category", TEXT, max_length=50),
        Field("unit_cost", TEXT),
        Field("unit_price", TEXT),
        Field("weight_kg", TEXT),
        Field("is_active", FLAG, default=True),
        Field("is_active_sent", FLAG),
    ),
)

# Auxiliary dataset, not part of the database: dead stock lots that were offered at a markdown.
MARKDOWN_HISTORY = Table(
    "markdown_history",
    (
        Field("markdown_id", ID),
        Field("warehouse_id", ID, parent=WAREHOUSES),
        Field("product_id", ID, parent=PRODUCTS),
        Field("started_at", TIME),
        Field("markdown_percent", INTEGER),
        Field("units_offered", INTEGER),
        Field("units_sold", INTEGER),
    ),
)

# Decimal product columns, which arrive as free-form strings in the product feed.
PRODUCT_DECIMAL_FIELDS = tuple(
    field for field in PRODUCTS.fields if isinstance(field.data_type, DecimalType)
)
