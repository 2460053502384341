"""What a table's change history tells beyond its current rows: which changes
had no effect, which values a product had when, and how orders change status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.changes import assemble_checked
from retailstar.operators.keys import dense_keys
from retailstar.scratch import written
from retailstar.warehouse import LOADED

#: Product values whose change opens a new version.
VERSIONED = ["category_id", "product_name", "sale_price", "cost_price"]


def with_presence(history: DataFrame, table: str) -> DataFrame:
    """The changes in a table's ``history``, each with ``present``: whether the id
    had a row just before it. Changes with a broken rule count for nothing.

    After a valid change the row is there, unless that was a DELETE; so the last
    valid change before decides.
    """
    earlier = Window.partitionBy("id").orderBy("change_seq").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("valid"), F.col("kind")), ignorenulls=True).over(earlier)
    return assemble_checked(history, table).withColumn("present", F.coalesce(last != "DELETE", F.lit(False)))


def unapplied_changes(history: DataFrame, table: str) -> DataFrame:
    """``id``, ``change_seq`` and ``reason`` of each change that left the table as
    it was: ``invalid_image``, ``id_exists`` or ``id_missing``."""
    reason = (F.when(~F.col("valid"), "invalid_image")
              .when((F.col("kind") == "INSERT") & F.col("present"), "id_exists")
              .when((F.col("kind") == "DELETE") & ~F.col("present"), "id_missing"))
    changes = with_presence(history, table).where(F.col("change_seq") > LOADED)
    return changes.select("id", "change_seq", reason.alias("reason")).where("reason is not null")


def product_history(history: DataFrame, products: DataFrame) -> DataFrame:
    """One row per stretch during which a product was there with the same category,
    name and prices: ``product_id``, ``version`` (1, 2, ... in time), the values,
    and the changes that opened and ended it (``valid_from``, ``valid_to``; null
    if it was loaded so or is still in force).

    ``history`` has the products that changes named, ``products`` the current rows.
    """
    effective = F.col("valid") & ((F.col("kind") == "UPDATE") | ((F.col("kind") == "DELETE") == F.col("present")))
    by_time = Window.partitionBy("id").orderBy("change_seq")
    values = F.when(F.col("kind") != "DELETE", F.struct(*[F.col("img")[c].alias(c) for c in VERSIONED]))
    states = with_presence(history, "products").where(effective).select("id", "change_seq", values.alias("state"))
    turns = (states.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
             .withColumn("valid_to", F.lead("change_seq").over(by_time)).where("state is not null"))
    changed = turns.select(F.col("id").alias("product_id"), F.row_number().over(by_time).alias("version"), "state.*",
                           F.nullif("change_seq", F.lit(LOADED)).alias("valid_from"), "valid_to")
    never = F.lit(None).cast("bigint")
    untouched = products.join(history.select("id"), "id", "left_anti").select(
        F.col("id").alias("product_id"), F.lit(1).alias("version"), *VERSIONED, never.alias("valid_from"), never.alias("valid_to"))
    return changed.unionByName(untouched)


def status_moves(history: DataFrame) -> DataFrame:
    """Each change of a present order's status: ``id``, ``from_status``,
    ``to_status`` and ``hours``, the time since a change gave the order its old
    status. Hours are null for a status that the order was loaded with, and where
    a time is missing. Statuses are compared trimmed and in lower case; null is one.
    """
    effective = F.col("valid") & ((F.col("kind") == "UPDATE") | ((F.col("kind") == "DELETE") == F.col("present")))
    by_time = Window.partitionBy("id").orderBy("change_seq")
    states = with_presence(history, "orders").where(effective).select(
        "id", "change_seq", "kind", "present", F.lower(F.trim("img.order_status")).alias("status"), F.col("img.updated_at").alias("at"))
    states = states.withColumn("before", F.lag("status").over(by_time))
    gives = (F.col("kind") != "DELETE") & (~F.col("present") | ~F.col("status").eqNullSafe(F.col("before")))
    given = F.when(gives, F.struct(F.when(F.col("change_seq") > LOADED, F.col("at")).alias("at")))
    since = F.last(given, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))["at"]
    states = states.withColumn("gives", gives).withColumn("lasted", F.col("at") - since)
    seconds = F.expr("extract(DAY FROM lasted) * 86400 + extract(HOUR FROM lasted) * 3600 + extract(MINUTE FROM lasted) * 60 + extract(SECOND FROM lasted)")
    return states.where((F.col("kind") == "UPDATE") & F.col("present") & F.col("gives")).select(
        "id", F.col("before").alias("from_status"), F.col("status").alias("to_status"), (seconds.cast("double") / 3600).alias("hours"))


def order_status_times(history: DataFrame) -> DataFrame:
    """Per pair of statuses: how many moves and orders went from one to the other,
    and the mean and median hours that orders had stayed in the first.

    The median is exact: all moves are sorted once across tasks and numbered, and
    each pair's middle places are looked up, so no pair has to fit into one task.
    """
    pair = ["from_status", "to_status"]
    moves = written(status_moves(history), "moves")
    totals = moves.groupBy(*pair).agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("id").alias("orders"),
                                      F.count("hours").alias("timed_moves"), F.avg("hours").alias("mean_hours"))
    places = dense_keys(moves.where("hours is not null").select(*pair, "hours"), [*pair, "hours"], "place")
    ends = places.groupBy(*pair).agg((F.min("place") + F.max("place")).alias("ends"))

    def with_pair(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.withColumnsRenamed({c: f"_{c}" for c in pair})
        same = F.col("from_status").eqNullSafe(F.col("_from_status")) & F.col("to_status").eqNullSafe(F.col("_to_status"))
        return left.join(right, same, how).drop("_from_status", "_to_status")

    middle = with_pair(places, ends, "inner").where("place IN (ends div 2, (ends + 1) div 2)")
    return with_pair(totals, middle.groupBy(*pair).agg(F.avg("hours").alias("median_hours")), "left").select(
        *pair, "moves", "orders", "timed_moves", "mean_hours", "median_hours")
