"""What the text operators share: reading documents, words, and hash folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def held_out(fold_count: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from:
    crc32 of the id as text, modulo ``fold_count``, equals ``fold``. A null id
    counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % fold_count == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held: Column, per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of each class,
    none of them held out. The choice depends only on ids, so reruns agree."""
    usable = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & ~held))
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    # At most twice per_class rows, so the broadcast is bounded.
    return id_and_text(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")


def sent_if_small(table: DataFrame, most_rows: int) -> DataFrame:
    """``table`` to be broadcast if it has at most ``most_rows`` rows; beyond
    that Spark joins it by shuffling."""
    return F.broadcast(table) if table.count() <= most_rows else table
