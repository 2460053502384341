"""Change-feed operators: assemble, net, resolve, apply and capture changes.

A feed row is a raw image with ``stream_action`` (INSERT = new image,
DELETE = old image), ``is_update`` and ``change_seq``. A *change* is one
row, or both rows of an update pair (same id and change_seq). Applied in
change_seq order, per id:

* a plain DELETE removes the row,
* an update pair sets the row to its new image (adding it if absent),
* a plain INSERT adds the row only if it is absent.

So an id's final state is fixed by its last DELETE or update pair (the last
"reset") and the first plain INSERT after it; without a reset, the base row
wins over any INSERT. Both are found with ``max``/``min`` over structs that
lead with change_seq: partial aggregations, so an id with a huge history is
combined map-side, and the result never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.scratch import written
from retailstar.schemas import RAW_TABLES, RawTable
from retailstar.sources.raw import conform, rule_violations

KEYS = ["change_seq", "id", "stream_action"]


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """Drop delivered copies: rows equal in (change_seq, id, stream_action)
    are copies of one row."""
    return feed.dropDuplicates(KEYS)


def _image(table: RawTable) -> Column:
    return F.struct(*[F.col(c) for c in table.column_names])


def check_feed(feed: DataFrame, table: RawTable | str) -> DataFrame:
    """The feed's rows, copies once, with declared types and ``reason``: the load
    rules that a row's image breaks, joined by commas, or null."""
    table = RAW_TABLES[table] if isinstance(table, str) else table
    broken = F.array_join(rule_violations(table), ",")
    checked = conform(dedupe_feed(feed), table, keep=["stream_action", "is_update", "change_seq"])
    return checked.withColumn("reason", F.when(broken != "", broken)).drop("_out_of_range")


def assemble_changes(feed: DataFrame, table: RawTable | str) -> DataFrame:
    """One row per (id, change_seq): ``kind`` (DELETE, UPDATE or INSERT),
    the new image ``img`` and ``valid`` (no image breaks a load rule).

    The DELETE half of an update pair whose INSERT half never arrived has no
    effect and is dropped.
    """
    return assemble_checked(check_feed(feed, table), table)


def assemble_checked(checked: DataFrame, table: RawTable | str) -> DataFrame:
    """:func:`assemble_changes` for rows that :func:`check_feed` returned."""
    table = RAW_TABLES[table] if isinstance(table, str) else table
    checked = checked.withColumn("_ok", F.col("reason").isNull())
    is_ins = F.col("stream_action") == "INSERT"
    is_del = F.col("stream_action") == "DELETE"
    g = checked.groupBy("id", "change_seq").agg(
        F.max(F.when(is_ins, _image(table))).alias("img"),
        F.max(F.col("is_update")).alias("is_update"),
        F.max(is_ins).alias("has_ins"),
        F.max(is_del).alias("has_del"),
        F.min("_ok").alias("valid"))
    kind = (F.when(F.col("has_ins") & (F.col("is_update") | F.col("has_del")), "UPDATE")
             .when(F.col("has_ins"), "INSERT")
             .when(F.col("has_del") & ~F.col("is_update"), "DELETE"))
    return g.select("id", "change_seq", kind.alias("kind"), "img", "valid").where(F.col("kind").isNotNull())


def resolve_changes(changes: DataFrame) -> DataFrame:
    """Per touched id: ``reset`` (last DELETE/UPDATE as struct change_seq,
    is_update, img) and ``first_insert`` (first INSERT after it, as struct
    change_seq, img). Invalid changes are skipped.

    Changes and resets are written in between: both are used twice, and one task
    never holds the sorted rows of all steps at once."""
    valid = written(changes.where(F.col("valid")), "changes")
    resets = written(valid.where(F.col("kind").isin("DELETE", "UPDATE"))
                     .groupBy("id").agg(F.max(F.struct("change_seq", (F.col("kind") == "UPDATE").alias("is_update"),
                                                        "img")).alias("reset")), "resets")
    inserts = valid.where(F.col("kind") == "INSERT").select("id", "change_seq", "img")
    after = (inserts.join(resets.select("id", F.col("reset.change_seq").alias("_reset_seq")), "id", "left")
             .where(F.col("_reset_seq").isNull() | (F.col("change_seq") > F.col("_reset_seq")))
             .groupBy("id").agg(F.min(F.struct("change_seq", "img")).alias("first_insert")))
    return resets.join(after, "id", "full")


def resolved_state(resolved: DataFrame) -> DataFrame:
    """Add ``decided`` (the final state does not depend on the base row) and
    ``final_img`` (the final image when decided and present, or the image
    to add when the id turns out absent from the base)."""
    has_reset = F.col("reset").isNotNull()
    img = (F.when(has_reset & F.col("reset.is_update"), F.col("reset.img"))
             .when(has_reset, F.col("first_insert.img"))
             .otherwise(F.col("first_insert.img")))
    last_seq = F.greatest(F.col("reset.change_seq"), F.col("first_insert.change_seq"))
    return resolved.select("id", has_reset.alias("decided"), img.alias("final_img"), last_seq.alias("last_seq"))


def apply_resolved(base: DataFrame, resolved: DataFrame, columns: list[str]) -> DataFrame:
    """Final table: ``base`` with the resolved changes applied by id.

    The resolved side (one row per touched id) is written first, so Spark
    knows its size in bytes and broadcasts it only if that is small.
    """
    state = resolved_state(resolved)
    small = written(state, "side")
    touched_base = base.join(small, "id", "left")
    kept = touched_base.where(F.col("decided").isNull() | ~F.col("decided")).select(*columns)
    replaced = touched_base.where(F.col("decided") & F.col("final_img").isNotNull()).select("final_img.*")
    present_ids = base.select("id").join(small.select("id"), "id", "left_semi")
    added = (small.join(present_ids, "id", "left_anti")
             .where(F.col("final_img").isNotNull()).select("final_img.*"))
    return kept.unionByName(replaced).unionByName(added).select(*columns)


def apply_changes(base: DataFrame, feed: DataFrame, table: RawTable | str) -> tuple[DataFrame, DataFrame]:
    """Apply a whole change feed to a raw table.

    Returns (final table, quarantined feed rows with their reasons). Replaying
    feed rows changes nothing: copies count once and order comes from
    change_seq.
    """
    table = RAW_TABLES[table] if isinstance(table, str) else table
    changes = assemble_changes(feed, table)
    final = apply_resolved(base, resolve_changes(changes), table.column_names)
    checked = conform(dedupe_feed(feed), table, keep=["stream_action", "is_update", "change_seq"])
    reasons = rule_violations(table)
    quarantine = (checked.withColumn("reasons", reasons).where(F.size("reasons") > 0)
                  .drop("_out_of_range").withColumn("reason", F.array_join("reasons", ",")))
    return final, quarantine


def net_changes(feed: DataFrame, table: RawTable | str) -> DataFrame:
    """Collapse each id's history to its net effect.

    The old image is the DELETE image of the id's first change, the new
    image the INSERT image of its last change. Both → an update pair
    (nothing if equal, NULLs equal); only old → a DELETE; only new → an
    INSERT. Every output row carries the last change's change_seq.
    """
    table = RAW_TABLES[table] if isinstance(table, str) else table
    rows = dedupe_feed(feed)
    flag = F.when(F.col("stream_action") == "INSERT", 1).otherwise(0)
    entry = F.struct(F.col("change_seq"), flag.alias("ins"), _image(table).alias("img"))
    g = rows.groupBy("id").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
    old = F.when(F.col("first.ins") == 0, F.col("first.img"))
    new = F.when(F.col("last.ins") == 1, F.col("last.img"))
    pair = old.isNotNull() & new.isNotNull()
    same = pair & old.eqNullSafe(new)
    seq = F.col("last.change_seq")
    out = F.when(same, F.array()).when(pair, F.array(
        F.struct(old.alias("img"), F.lit("DELETE").alias("stream_action"), F.lit(True).alias("is_update")),
        F.struct(new.alias("img"), F.lit("INSERT").alias("stream_action"), F.lit(True).alias("is_update")),
    )).when(old.isNotNull(), F.array(
        F.struct(old.alias("img"), F.lit("DELETE").alias("stream_action"), F.lit(False).alias("is_update")),
    )).when(new.isNotNull(), F.array(
        F.struct(new.alias("img"), F.lit("INSERT").alias("stream_action"), F.lit(False).alias("is_update")),
    )).otherwise(F.array())
    exploded = g.select(seq.alias("change_seq"), F.explode(out).alias("r"))
    return exploded.select("r.img.*", "r.stream_action", "r.is_update", "change_seq")


def capture_changes(before: DataFrame, after: DataFrame, table: RawTable | str) -> DataFrame:
    """Change rows that turn snapshot ``before`` into ``after`` (matched by id).

    Applying them to ``before`` as a feed yields ``after``.
    """
    table = RAW_TABLES[table] if isinstance(table, str) else table
    cols = table.column_names
    b = before.select("id", _image(table).alias("b"))
    a = after.select("id", _image(table).alias("a"))
    j = b.join(a, "id", "full")
    both = F.col("b").isNotNull() & F.col("a").isNotNull()
    out = (F.when(both & F.col("b").eqNullSafe(F.col("a")), F.array())
            .when(both, F.array(F.struct(F.col("b").alias("img"), F.lit("DELETE").alias("stream_action"),
                                         F.lit(True).alias("is_update")),
                                F.struct(F.col("a").alias("img"), F.lit("INSERT").alias("stream_action"),
                                         F.lit(True).alias("is_update"))))
            .when(F.col("b").isNotNull(), F.array(F.struct(F.col("b").alias("img"), F.lit("DELETE").alias("stream_action"),
                                                           F.lit(False).alias("is_update"))))
            .otherwise(F.array(F.struct(F.col("a").alias("img"), F.lit("INSERT").alias("stream_action"),
                                        F.lit(False).alias("is_update")))))
    exploded = j.select(F.explode(out).alias("r"))
    return exploded.select(*[F.col(f"r.img.{c}").alias(c) for c in cols], "r.stream_action", "r.is_update")
