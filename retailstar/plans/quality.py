"""Quality reports over the raw tables as delivered: repeated keys, orphan
references, rule-breaking values and load freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.operators.quality import duplicate_keys, invalid_rows, orphan_rows, union_all
from retailstar.schemas import FEED_NAMES, RAW_TABLES, SOURCE_NAMES


def duplicate_key_report(stored: dict[str, DataFrame]) -> DataFrame:
    """Values of declared primary and unique keys on more than one row.

    ``stored`` maps raw table names (customers, ...) to the tables as
    delivered; rows are labelled with the delivered table name."""
    frames = []
    for name, table in RAW_TABLES.items():
        for column in ("id",) + table.unique:
            frames.append(duplicate_keys(stored[name], column).select(
                F.lit(SOURCE_NAMES[name]).alias("table_name"), F.lit(column).alias("column_name"),
                "value", "row_count", "distinct_rows"))
    return union_all(frames)


def orphan_reference_report(stored: dict[str, DataFrame]) -> DataFrame:
    """Child values of every declared reference that match no parent id."""
    frames = []
    for name, table in RAW_TABLES.items():
        for fk, parent in table.references.items():
            frames.append(orphan_rows(stored[name], fk, stored[parent]).select(
                F.lit(SOURCE_NAMES[name]).alias("child_table"), F.lit(fk).alias("child_column"),
                "missing_value", "row_count"))
    return union_all(frames)


def invalid_value_report(stored: dict[str, DataFrame]) -> DataFrame:
    """Values breaking a declared NOT NULL, length or decimal-range rule."""
    frames = [invalid_rows(stored[name], table).select(
        F.lit(SOURCE_NAMES[name]).alias("table_name"), "id", "column_name", "rule")
        for name, table in RAW_TABLES.items()]
    return union_all(frames)


def table_freshness(stored: dict[str, DataFrame], feeds: dict[str, DataFrame]) -> DataFrame:
    """Row count, distinct ids, latest audit times and change sequence per
    raw table and feed, named as delivered."""
    frames = []
    for name, df in stored.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids"),
                             F.max("created_at").alias("max_created_at"), F.max("updated_at").alias("max_updated_at"),
                             F.lit(None).cast(T.LongType()).alias("max_change_seq"))
                      .select(F.lit(SOURCE_NAMES[name]).alias("table_name"), "*"))
    for name, df in feeds.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids"),
                             F.max("created_at").alias("max_created_at"), F.max("updated_at").alias("max_updated_at"),
                             F.max("change_seq").alias("max_change_seq"))
                      .select(F.lit(FEED_NAMES[name]).alias("table_name"), "*"))
    return union_all(frames)
