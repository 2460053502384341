"""Daily sales totals kept current as orders and order lines change.

``analytics.lines_by_order`` holds the amounts of every order line by ranges of
its order id, and ``analytics.daily_totals`` the totals per range and order date.
A micro-batch merges its changes into the stored raw tables and then renews only
ranges that a changed order or line lies in, or lay in before: what the old rows
had added to a date goes with them. A range is always derived from the rows that
are there, so a micro-batch that runs again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import catalog, warehouse

LINES, TOTALS = "analytics.lines_by_order", "analytics.daily_totals"


def _amounts(items: DataFrame) -> DataFrame:
    net = (F.col("quantity") * F.col("unit_price") - F.col("discounts")).try_cast("decimal(18,2)")
    return items.where("order_id is not null").select("id", "order_id", "quantity", net.alias("net"))


def _totals(lines: DataFrame, orders: DataFrame, width: int) -> DataFrame:
    """Totals per range of order ids and date; ``from_order`` is an order in the range."""
    dated = lines.join(orders.select(F.col("id").alias("order_id"), "order_date"), "order_id")
    return dated.groupBy(F.expr(f"order_id div {width}").alias("range"), "order_date").agg(
        F.min("order_id").alias("from_order"), F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("net").cast("decimal(28,2)").alias("net_total")).drop("range")


def _state(spark: SparkSession) -> str:
    """Which state of the raw tables the totals have to match."""
    about = [catalog.properties(spark, f"raw.{t}") for t in ("orders", "order_items")]
    return " ".join(f"{a['load']} {a['refreshed']} {a['undone']}" for a in about)


def prepare(spark: SparkSession) -> None:
    """Store lines and totals from the raw tables, unless they match them already."""
    if catalog.properties(spark, TOTALS).get("state") == _state(spark):
        return
    width = int(catalog.properties(spark, "raw.orders")["width"])
    lines = catalog.store_in_buckets(_amounts(warehouse.read(spark, "raw.order_items")), LINES, "order_id", width)
    catalog.store_in_buckets(_totals(lines, warehouse.read(spark, "raw.orders"), width), TOTALS, "from_order", width, state=_state(spark))


def merge(spark: SparkSession, orders: DataFrame, items: DataFrame) -> None:
    """Merge changes of orders and order lines into the raw tables and the totals."""
    name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    touched_orders = warehouse.merge_feed(spark, "orders", orders, name)
    touched_lines = warehouse.merge_feed(spark, "order_items", items, name)
    width = int(catalog.properties(spark, LINES)["width"])
    ranges = set() if touched_orders is None else set(warehouse.buckets_of(touched_orders, width))
    if touched_lines is not None:
        own = warehouse.buckets_of(touched_lines, int(catalog.properties(spark, "raw.order_items")["width"]))
        # The history of a line names every order that it ever belonged to.
        named = warehouse.change_history(spark, "order_items", own).join(touched_lines, "id", "left_semi").select(F.col("order_id").alias("id"))
        of_lines = warehouse.buckets_of(named.where("id is not null"), width)
        current = _amounts(catalog.stored(spark, "raw.order_items", own).join(touched_lines, "id", "left_semi"))
        others = catalog.stored(spark, LINES, of_lines).join(touched_lines, "id", "left_anti")
        catalog.replace_buckets(others.unionByName(current), LINES, "order_id", of_lines)
        ranges |= set(of_lines)
    if ranges:
        renewed = _totals(catalog.stored(spark, LINES, list(ranges)), catalog.stored(spark, "raw.orders", list(ranges)), width)
        catalog.replace_buckets(renewed, TOTALS, "from_order", list(ranges))
    catalog.note(spark, TOTALS, state=_state(spark))


def daily_sales(spark: SparkSession) -> DataFrame:
    """Lines, units and net amount per order date, from the kept totals."""
    return catalog.stored(spark, TOTALS).groupBy("order_date").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("net_total").cast("decimal(28,2)").alias("net_total"))
