"""Training shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's
fractional rank says how far through its source it comes; ordering all rows by
it interleaves the sources in proportion to their sizes, so any stretch of that
order, and hence every shard cut from it, has the mixture of the whole.

Both rankings are global sorts over many tasks. A source that holds a third of
all rows is spread like any other, as its rows are told apart by their hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.keys import dense_keys
from retailstar.scratch import written

SHARDS = 8


def assign_shards(rows: DataFrame, shards: int = SHARDS, source: str = "source", key: str = "doc_id",
                  seed: int = 0) -> DataFrame:
    """``rows`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot``,
    the place within the shard, without gaps from 0.

    Shards differ by one row at most, and so does each source's share of them
    from its exact part, give or take one row per other source at the cuts. The
    result depends on ``seed``, the keys and the sources alone. A null source
    counts as the source ''. Rows that repeat a key, or have none, each get a
    slot; which of them gets which is open. Columns named ``shard`` or ``slot``
    are replaced. An empty table gives no rows.

    All columns travel along twice, so leave texts out and join them later, or
    use :func:`write_shards`.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*others).alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                         F.xxhash64(F.lit(seed), F.col(key)).alias("draw"))
    ranked = dense_keys(packed, ["source", "draw"], "rank")
    sources = ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    total = sources.agg(F.sum("size")).first()[0] or 1
    fraction = (F.col("rank") - F.col("first") + 0.5) / F.col("size")
    mixed = dense_keys(ranked.join(sources, "source").select("row", "draw", fraction.alias("fraction")), ["fraction", "draw"], "place")
    place = mixed.select("row", (F.col("place") - 1).alias("place"))
    return (place.withColumn("shard", F.expr(f"cast(place * {shards} div {total} as int)"))
            .select("row.*", "shard", F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}").alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, source: str = "source", key: str = "doc_id",
                 seed: int = 0) -> None:
    """Write ``docs`` as Parquet to the new folder ``path``, one subfolder per
    shard, its rows in slot order. Rules as in :func:`assign_shards`."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    numbered = written(docs.select(F.struct(*others).alias("document"), F.monotonically_increasing_id().alias("row")), "to-shard")
    narrow = numbered.select("row", F.col("document")[source].alias("source"), F.col("document")[key].alias("key"))
    placed = assign_shards(narrow, shards, "source", "key", seed).select("row", "shard", "slot")
    (numbered.join(placed, "row").select("document.*", "shard", "slot")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
