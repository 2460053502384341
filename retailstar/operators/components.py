"""Connected components of a link table, without gathering anyone's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.scratch import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in
    ``links`` (columns ``a`` and ``b``).

    In turns, each id hands its larger neighbours and its smaller ones to the
    smallest of them, until every id points at the smallest of its component.
    That takes about as many turns as the logarithm of the longest chain. An
    id with many neighbours is only ever aggregated or joined.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # Larger neighbours move to the smallest one.
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        # Smaller neighbours move to the smallest one.
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(near.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
