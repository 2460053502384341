"""Declared schemas and rules of the shop's raw layer, its change feeds and
its star schema.

Raw tables keep the shop's declared column types: ids and counts BIGINT,
money DECIMAL(10,2), dates DATE and audit times TIMESTAMP_NTZ. The declared
rules (NOT NULL, VARCHAR lengths, decimal range) are checked on load and the
breaking rows are quarantined, since Parquet enforces none of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
STRING = T.StringType()
DATE = T.DateType()
TS_NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
AUDIT = [("created_at", TS_NTZ), ("updated_at", TS_NTZ)]


@dataclass(frozen=True)
class RawTable:
    """One raw table: its columns, declared rules and declared references."""

    name: str
    columns: list[tuple[str, T.DataType]]
    not_null: tuple[str, ...] = ("id",)
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def money_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, T.DecimalType)]


# The seven raw tables with the lengths, NOT NULL columns, unique columns and
# foreign keys the shop declares for them.
CATEGORY = RawTable(
    "category",
    [("id", BIGINT), ("category_name", STRING)] + AUDIT,
    max_length={"category_name": 100},
)
CUSTOMERS = RawTable(
    "customers",
    [("id", BIGINT), ("first_name", STRING), ("last_name", STRING), ("email", STRING),
     ("phone", STRING), ("city", STRING), ("country", STRING), ("gender", STRING),
     ("signup_date", DATE), ("dob", DATE)] + AUDIT,
    not_null=("id", "first_name"),
    max_length={"first_name": 100, "last_name": 100, "email": 100, "city": 50, "country": 50},
    unique=("email", "phone"),
)
PRODUCTS = RawTable(
    "products",
    [("id", BIGINT), ("category_id", BIGINT), ("product_name", STRING), ("sale_price", MONEY),
     ("cost_price", MONEY), ("stock_quantity", BIGINT)] + AUDIT,
    max_length={"product_name": 100},
    references={"category_id": "category"},
)
ORDERS = RawTable(
    "orders",
    [("id", BIGINT), ("customer_id", BIGINT), ("order_date", DATE), ("order_status", STRING)] + AUDIT,
    max_length={"order_status": 100},
    references={"customer_id": "customers"},
)
ORDER_ITEMS = RawTable(
    "order_items",
    [("id", BIGINT), ("order_id", BIGINT), ("product_id", BIGINT), ("quantity", BIGINT),
     ("unit_price", MONEY), ("discounts", MONEY)] + AUDIT,
    references={"order_id": "orders", "product_id": "products"},
)
PAYMENTS = RawTable(
    "payments",
    [("id", BIGINT), ("order_id", BIGINT), ("payment_method", STRING), ("payment_status", STRING),
     ("payment_date", DATE)] + AUDIT,
    max_length={"payment_method": 100, "payment_status": 100},
    references={"order_id": "orders"},
)
REVIEWS = RawTable(
    "reviews",
    [("id", BIGINT), ("customer_id", BIGINT), ("product_id", BIGINT), ("rating", BIGINT),
     ("review_text", STRING), ("review_date", DATE)] + AUDIT,
    max_length={"review_text": 500},
    references={"customer_id": "customers", "product_id": "products"},
)

RAW_TABLES: dict[str, RawTable] = {
    t.name: t for t in (CATEGORY, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS)
}

# Names under which the shop's loaders deliver the raw tables and the feeds.
SOURCE_NAMES = {
    "category": "shop_categories",
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "payments": "shop_payments",
    "reviews": "shop_reviews",
}
FEED_NAMES = {
    "category": "feed_categories",
    "customers": "feed_customers",
    "products": "feed_products",
    "orders": "feed_orders",
    "order_items": "feed_order_items",
}

# Change metadata that follows the raw columns on every feed row.
CHANGE_COLUMNS = [("stream_action", STRING), ("is_update", T.BooleanType()), ("change_seq", BIGINT)]


def feed_schema(table: str) -> T.StructType:
    """Schema of a change feed: the raw row followed by the change metadata."""
    cols = RAW_TABLES[table].columns + CHANGE_COLUMNS
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_id", "customer_name", "email", "phone", "city", "country", "gender",
    "signup_date", "signup_year", "signup_month", "signup_quarter", "days_as_customer",
    "customer_segment", "dob", "age", "age_group",
]
DIM_PRODUCTS_COLUMNS = [
    "product_key", "product_id", "category_id", "product_name", "category_name", "sale_price",
    "cost_price", "profit_margin", "profit_percent", "stock_quantity", "stock_status",
    "price_segment", "margin_category", "dim_products_updated",
]
FACT_SALES_COLUMNS = [
    "sales_key", "order_id", "order_items_id", "customer_key", "customer_name", "product_key",
    "product_name", "order_date", "order_status", "product_id", "quantity", "unit_price",
    "discounts", "discounts_flag", "gross_amount", "net_amount", "cost_amount",
    "net_profit_amount", "order_size",
]
