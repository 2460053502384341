"""Dense surrogate keys without a single-partition window.

``row_number() over (order by k)`` moves the whole table into one task. Here
the rows are range-partitioned on the ordering columns and sorted within
each partition; every row gets its position inside its partition, the
per-partition counts (one small row per partition) become running offsets,
and key = offset + position + 1. The tagged rows are written first, so
the counts and the positions come from the same materialised partitions even
if executors are lost and work is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.scratch import written

_POS_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: its rows are written to shared storage and read from
    there, so every use sees the same rows, nothing stays in the executors'
    memory, and a lost executor costs no recomputation."""
    return written(df, "rows")


cut_lineage = materialize


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_keys(df: DataFrame, order_by: list[str | Column], key_col: str, start: int | Column = 0,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` numbering rows start+1 … start+N in ``order_by`` order.

    Column names sort ascending with NULLs first; pass sort expressions such
    as ``F.col('x').desc_nulls_first()`` for other orders. With duplicate
    ordering values the keys are still dense and distinct; which tied row
    gets which key is then unspecified.
    """
    n = _partitions(df, num_partitions)
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    return number_in_place(df.repartitionByRange(n, *order).sortWithinPartitions(*order), key_col, start)


def number_in_place(df: DataFrame, key_col: str, start: int | Column = 0) -> DataFrame:
    """Add ``key_col`` numbering rows start+1 … start+N in the order that they have
    already, partition after partition."""
    tagged = (df.withColumn("_rid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_rid", _POS_BITS))
                .withColumn("_pos", F.col("_rid").bitwiseAND((1 << _POS_BITS) - 1))
                .drop("_rid"))
    tagged = materialize(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per range partition, so this window and the broadcast
    # below are bounded by the partition count, not by the data.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = (tagged.join(F.broadcast(offsets), "_part")
                   .withColumn(key_col, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("bigint")))
    return keyed.select(key_col, *df.columns)


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key in ``df``; 0 for an empty table."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def continue_keys(new_rows: DataFrame, above: int, order_by: list[str], key_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Number ``new_rows`` above + 1 … above + N in ``order_by`` order."""
    return dense_keys(new_rows, order_by, key_col, start=above, num_partitions=num_partitions)


def assign_ids(rows: DataFrame, existing: DataFrame, order_by: list[str], id_col: str = "id",
               num_partitions: int | None = None) -> DataFrame:
    """Auto-increment: give every row of ``rows`` a fresh id after the largest
    id of ``existing``, numbered in ``order_by`` order (NULLs first)."""
    top = max_key(existing, id_col)
    others = [c for c in rows.columns if c != id_col]
    keyed = dense_keys(rows.select(*others), order_by, id_col, start=top, num_partitions=num_partitions)
    return keyed.select(*rows.columns)
