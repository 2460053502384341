"""Order lines that cannot enter the sales fact, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar import scratch


def unmatched_sales_lines(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                          categories: DataFrame) -> DataFrame:
    """Order lines that cannot enter the fact, with the first missing link:
    no_order, no_customer, no_product or no_category."""
    o = orders.select(F.col("id").alias("order_id"), "customer_id", F.lit(True).alias("_has_order"))
    c = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_has_customer"))
    p = products.select(F.col("id").alias("product_id"), "category_id", F.lit(True).alias("_has_product"))
    k = scratch.written(categories.select(F.col("id").alias("category_id"), F.lit(True).alias("_has_category")), "side")
    j = (items.select(F.col("id").alias("order_items_id"), "order_id", "product_id")
         .join(o, "order_id", "left").join(c, "customer_id", "left")
         .join(p, "product_id", "left").join(k, "category_id", "left"))
    reason = (F.when(F.col("_has_order").isNull(), "no_order")
               .when(F.col("_has_customer").isNull(), "no_customer")
               .when(F.col("_has_product").isNull(), "no_product")
               .when(F.col("_has_category").isNull(), "no_category"))
    return j.select("order_items_id", "order_id", "product_id", reason.alias("reason")).where(F.col("reason").isNotNull())
