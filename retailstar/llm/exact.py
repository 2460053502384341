"""Exact deduplication through an extendible-hash index.

Every text gets a 64-bit key. A directory maps the leading bits of a key to a
bucket; a bucket with too many distinct keys splits in two, which doubles the
directory when the bucket already used all of its bits. The index is a table
on shared storage with one entry per distinct text. Texts whose keys collide
are chained as entries of their own, because entries are grouped by the text
itself, byte for byte. Copies are folded into their entry before they travel,
so a text that fills a third of the corpus is one entry per task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import id_and_text
from retailstar.scratch import written

#: Most distinct keys in a bucket before it splits.
BUCKET_KEYS = 100_000
#: The directory has at most 2 ** MAX_DEPTH slots.
MAX_DEPTH = 16


def normalised(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def split_buckets(slot_sizes: dict[int, int], bucket_keys: int, max_depth: int) -> list[int]:
    """The directory: for each slot of leading key bits, the number of its bucket.

    ``slot_sizes`` counts distinct keys by their first ``max_depth`` bits. It
    starts as one bucket; overfull buckets split until they fit or have no
    bits left.
    """
    buckets, waiting = [], [(0, 0)]
    while waiting:
        depth, prefix = waiting.pop()
        low, high = prefix << (max_depth - depth), (prefix + 1) << (max_depth - depth)
        size = sum(n for slot, n in slot_sizes.items() if low <= slot < high) if depth < max_depth else 0
        if size > bucket_keys:
            waiting += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
        else:
            buckets.append((depth, prefix))
    deepest = max(depth for depth, _ in buckets)
    return [k for k, (depth, _) in enumerate(buckets) for _ in range(1 << (deepest - depth))]


def bucket_of(key: Column, directory: list[int]) -> Column:
    """Look the key's leading bits up in the directory."""
    depth = (len(directory) - 1).bit_length()
    slot = F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0)
    return F.element_at(F.from_json(F.lit(json.dumps(directory)), "array<int>"), slot.cast("int") + 1)


def exact_duplicates(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the text with white-space runs as one space.

    Of equal texts the smallest ``doc_id`` stays. Null and empty texts are
    equal. Rows without an id stay only if no copy has one; rows that repeat
    both id and text are marked alike. An empty table gives no rows.
    """
    rows = id_and_text(docs).withColumn("text", normalised(F.col("text")))
    keyed = rows.withColumn("key", F.xxhash64("text"))
    prints = written(keyed.select("doc_id", "key", F.unhex(F.sha2("text", 256)).alias("digest")), "text-keys")

    slots = (prints.select("key").distinct()
             .groupBy(F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int").alias("slot")).count())
    directory = split_buckets({r["slot"]: r["count"] for r in slots.collect()}, bucket_keys, MAX_DEPTH)

    bucket = bucket_of(F.col("key"), directory).alias("bucket")
    entries = (keyed.groupBy("key", "text")
               .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select(bucket, "key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    index = written(entries.repartitionByRange("bucket", "key"), "text-index")

    found = prints.select("*", bucket).join(index, ["bucket", "key", "digest"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies of a text that :func:`exact_duplicates` drops."""
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
