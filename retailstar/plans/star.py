"""The star schema: customer and product dimensions and the sales fact.

Dimensions are cleaned, banded copies of the raw rows with dense surrogate
keys; the fact holds one row per order line that has its order, customer
and product, with money amounts and bands. Clock values (``as_of`` for
tenure and age, ``now`` for load stamps) are arguments, so a rerun with the
same inputs gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions import rules
from retailstar.functions.money import to_money
from retailstar.functions.text import title_case, trim_spaces
from retailstar.operators.keys import dense_keys, materialize, number_in_place
from retailstar.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_SALES_COLUMNS
from retailstar.sources.raw import read_and_load


def date_col(value: dt.date | Column | None) -> Column:
    """A DATE column from a Python date (default: today)."""
    if value is None:
        return F.current_date()
    return value if isinstance(value, Column) else F.lit(value).cast(T.DateType())


def timestamp_col(value: dt.datetime | Column | None) -> Column:
    """A session TIMESTAMP column from a Python datetime (default: now)."""
    if value is None:
        return F.current_timestamp()
    return value if isinstance(value, Column) else F.lit(value).cast(T.TimestampType())


# --- customer dimension --------------------------------------------------------

def customer_attributes(customers: DataFrame, as_of: dt.date | Column | None) -> DataFrame:
    """Every dimension column except the key, for raw customer rows."""
    today = date_col(as_of)
    days = rules.days_between(F.col("signup_date"), today)
    age = rules.years_between(F.col("dob"), today)
    return customers.select(
        F.col("id").alias("customer_id"),
        rules.customer_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        F.lower(trim_spaces(F.col("email"))).alias("email"),
        trim_spaces(F.col("phone")).alias("phone"),
        F.upper(trim_spaces(F.col("city"))).alias("city"),
        F.upper(trim_spaces(F.col("country"))).alias("country"),
        rules.gender_code(F.col("gender")).alias("gender"),
        F.col("signup_date"),
        F.year("signup_date").alias("signup_year"),
        F.month("signup_date").alias("signup_month"),
        F.quarter("signup_date").alias("signup_quarter"),
        days.alias("days_as_customer"),
        rules.customer_segment(days).alias("customer_segment"),
        F.col("dob"),
        age.alias("age"),
        rules.age_group(age).alias("age_group"),
    )


def build_dim_customers(customers: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """One cleaned, banded row per raw customer; customer_key 1…N in id order."""
    attrs = customer_attributes(customers, as_of)
    return dense_keys(attrs, ["customer_id"], "customer_key").select(*DIM_CUSTOMERS_COLUMNS)


# --- product dimension ---------------------------------------------------------

def product_attributes(products: DataFrame, category_names: DataFrame, now: dt.datetime | Column | None,
                       how: str = "inner") -> DataFrame:
    """Every dimension column except the key.

    ``category_names`` has ``category_id`` and the cleaned ``category_name``.
    ``how='inner'`` drops products without a known category (full build);
    ``how='left'`` keeps them with a NULL name (incremental refresh).
    """
    sale, cost = F.col("sale_price"), F.col("cost_price")
    exact_percent = rules.profit_percent_exact(sale, cost)
    joined = products.join(category_names, "category_id", how)
    return joined.select(
        F.col("id").alias("product_id"),
        F.col("category_id"),
        title_case(trim_spaces(F.col("product_name"))).alias("product_name"),
        F.col("category_name"),
        sale, cost,
        (sale - cost).alias("profit_margin"),
        to_money(F.round(exact_percent, 2), 18, 2).alias("profit_percent"),
        F.col("stock_quantity"),
        rules.stock_status(F.col("stock_quantity")).alias("stock_status"),
        rules.price_segment(sale).alias("price_segment"),
        rules.margin_category(exact_percent).alias("margin_category"),
        timestamp_col(now).alias("dim_products_updated"),
    )


def clean_categories(categories: DataFrame) -> DataFrame:
    """category_id and its title-cased, trimmed name."""
    return categories.select(F.col("id").alias("category_id"),
                             rules.clean_category_name(F.col("category_name")).alias("category_name"))


def build_dim_products(products: DataFrame, categories: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Categorised products with cleaned names, margins and bands; product_key
    1…N in product id order. Products with a NULL or unknown category drop."""
    attrs = product_attributes(products, clean_categories(categories), now, how="inner")
    return dense_keys(attrs, ["product_id"], "product_key").select(*DIM_PRODUCTS_COLUMNS)


# --- sales fact ----------------------------------------------------------------

def line_columns(quantity: Column, unit_price: Column, discounts: Column, cost_price: Column) -> list[Column]:
    """discounts_flag, money amounts and order_size of one order line.

    Line amounts are DECIMAL(18,2); any NULL operand gives NULL.
    """
    gross = to_money(quantity * unit_price)
    net = to_money(gross - discounts)
    cost = to_money(quantity * cost_price)
    return [
        rules.discounts_flag(discounts).alias("discounts_flag"),
        gross.alias("gross_amount"),
        net.alias("net_amount"),
        cost.alias("cost_amount"),
        to_money(net - cost).alias("net_profit_amount"),
        rules.order_size(quantity).alias("order_size"),
    ]


def _orders_of_customers(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return (orders.select(F.col("id").alias("order_id"), "customer_id", "order_date", "order_status")
            .join(dim_customers.select("customer_id", "customer_key", "customer_name"), "customer_id").drop("customer_id"))


def _lines_of_products(items: DataFrame, dim_products: DataFrame) -> DataFrame:
    products = dim_products.select("product_id", "product_key", "product_name", "cost_price")
    return items.select(F.col("id").alias("order_items_id"), "order_id", "product_id", "quantity", "unit_price", "discounts").join(products, "product_id")


def matched_lines(orders: DataFrame, items: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Order lines with what the fact takes from their order, customer and product.

    Orders meet their customers and lines their products first, while their rows
    are narrow; Spark broadcasts the product dimension if it is small.
    """
    return _lines_of_products(items, dim_products).join(_orders_of_customers(orders, dim_customers), "order_id")


def with_amounts(lines: DataFrame) -> DataFrame:
    """Fact rows for :func:`matched_lines`, numbered or not."""
    amounts = line_columns(F.col("quantity"), F.col("unit_price"), F.col("discounts"), F.col("cost_price"))
    return lines.select("*", *amounts).select(*[c for c in FACT_SALES_COLUMNS if c != "sales_key" or c in lines.columns])


def sales_lines(orders: DataFrame, items: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows without sales_key."""
    return with_amounts(matched_lines(orders, items, dim_customers, dim_products))


def numbered_lines(orders: DataFrame, items: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """:func:`matched_lines` with sales_key 1…N in (order_id, order_items_id) order.

    Lines and orders meet in ranges of the order id, sorted as the keys need them,
    so the lines are shuffled once for both. An order is a list here, as ids may repeat.
    """
    about_order = ["customer_key", "customer_name", "order_date", "order_status"]
    lines = _lines_of_products(items.where("order_id is not null"), dim_products)
    owners = _orders_of_customers(orders, dim_customers).select("order_id", F.struct(*about_order).alias("_order"))
    of_order = Window.partitionBy("order_id").orderBy("order_items_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = (lines.unionByName(owners, allowMissingColumns=True).repartitionByRange("order_id")
           .withColumn("_orders", F.collect_list("_order").over(of_order)).where("_order is null")
           .select(*lines.columns, F.explode("_orders").alias("_order")).select(*lines.columns, "_order.*"))
    return number_in_place(met, "sales_key")


def build_fact_sales(orders: DataFrame, items: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """One row per order line with its order, customer and product; sales_key
    1…N in (order_id, order_items_id) order. Every order status counts."""
    return with_amounts(numbered_lines(orders, items, dim_customers, dim_products))


# --- everything at once --------------------------------------------------------

RAW_ORDER = ["category", "customers", "products", "orders", "order_items", "payments", "reviews"]


@dataclass
class Star:
    """Loaded raw tables (accepted rows), their quarantines and the star."""

    raw: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


STAR_INPUTS = ("category", "customers", "products", "orders", "order_items")


def load_raw_tables(spark: SparkSession, source_dir: str, now: dt.datetime, tables: tuple[str, ...] | list[str] = RAW_ORDER,
                    keep: tuple[str, ...] = ()) -> tuple[dict, dict]:
    """Accepted rows and quarantine of raw tables; those named in
    ``keep`` are computed once and kept, as later steps read them several
    times (as they would read the written raw layer)."""
    raw, quarantine = {}, {}
    for name in tables:
        result = read_and_load(spark, source_dir, name, now)
        raw[name], quarantine[name] = result.accepted, result.quarantine
        if name in keep:
            raw[name] = materialize(raw[name])
    return raw, quarantine


def build_star(spark: SparkSession, source_dir: str, as_of: dt.date, now: dt.datetime, numbered: bool = True) -> Star:
    """Load the delivered tables under ``source_dir`` and build the star.

    Reports leave ``numbered`` off: they never read ``sales_key``, and without
    it the fact is neither sorted nor written, and only the tables that the star
    needs and the columns that a report asks for are read.
    """
    raw, quarantine = load_raw_tables(spark, source_dir, now, *((RAW_ORDER, STAR_INPUTS) if numbered else (STAR_INPUTS,)))
    dim_c = build_dim_customers(raw["customers"], as_of)
    dim_p = build_dim_products(raw["products"], raw["category"], now)
    make = build_fact_sales if numbered else sales_lines
    fact = make(raw["orders"], raw["order_items"], dim_c, dim_p)
    return Star(raw, quarantine, dim_c, dim_p, fact)
