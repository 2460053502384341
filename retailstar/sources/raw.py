"""Loading raw tables: conform to the declared schema, reject rule-breaking
rows into a quarantine, keep exactly repeated rows once.

Plan shape: only ids travel to find those on several rows. All other rows are
checked where they are read; rows that share an id, usually few, are compared.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.schemas import RAW_TABLES, SOURCE_NAMES, RawTable
from retailstar.scratch import written


@dataclass
class LoadResult:
    """Accepted rows, ready to replace the raw table, and the quarantine."""

    accepted: DataFrame
    quarantine: DataFrame


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read one delivered Parquet table (any column types)."""
    return spark.read.parquet(path)


def _source_col(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def conform(df: DataFrame, table: RawTable, keep: list[str] | None = None) -> DataFrame:
    """Select the declared columns in order with their declared types.

    Values are converted with ``try_cast``; a money value that does not fit
    DECIMAL(10,2) becomes NULL and is flagged in ``_out_of_range``. Columns
    missing from the source read as NULL. ``keep`` lists extra columns to
    carry along unchanged (such as change metadata).
    """
    cols, flags = [], []
    for name, dtype in table.columns:
        src = _source_col(df, name, dtype)
        cast = src.try_cast(dtype)
        cols.append(cast.alias(name))
        if isinstance(dtype, T.DecimalType):
            flags.append(F.when(src.isNotNull() & cast.isNull(), F.lit(name)))
    extra = [F.col(c) for c in (keep or [])]
    out_of_range = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return df.select(*cols, *extra, out_of_range.alias("_out_of_range"))


def rule_violations(table: RawTable, out_of_range: Column | None = None) -> Column:
    """Array of broken declared rules of one conformed row, as 'rule:column'.

    ``out_of_range`` lists money columns whose value did not fit (default:
    the ``_out_of_range`` array made by :func:`conform`).
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in table.not_null]
    checks += [F.when(F.char_length(F.col(c)) > n, F.lit(f"too_long:{c}"))
               for c, n in table.max_length.items()]
    base = F.filter(F.array(*checks), lambda x: x.isNotNull())
    cols = F.col("_out_of_range") if out_of_range is None else out_of_range
    ranges = F.transform(cols, lambda c: F.concat(F.lit("out_of_range:"), c))
    return F.concat(base, ranges)


def fill_audit(df: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """NULL created_at / updated_at become the load time ``now``."""
    now_col = now if isinstance(now, Column) else F.lit(now).cast(T.TimestampNTZType())
    return (df.withColumn("created_at", F.coalesce("created_at", now_col))
              .withColumn("updated_at", F.coalesce("updated_at", now_col)))


def load_raw(df: DataFrame, table: RawTable | str, now: dt.datetime | Column) -> LoadResult:
    """Validate delivered rows of one raw table.

    A row is rejected when a declared rule breaks (NOT NULL, length in
    Unicode characters, decimal range) or when distinct rows share its id;
    then every row with that id is rejected. Exact copies are kept once.
    Accepted values stay exactly as delivered, except that NULL audit times
    become ``now``.

    The ids on several rows are found first, by an aggregation that collapses
    them before the shuffle, and stored. Spark then knows how few they are, and
    only their rows are shuffled, to drop copies and count what is left.
    """
    table = RAW_TABLES[table] if isinstance(table, str) else table
    names = table.column_names
    conformed = conform(df, table).withColumn("_out_of_range", F.array_join("_out_of_range", ","))
    repeated = written(conformed.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
                       .where("_rows > 1").select("id", F.lit(True).alias("_repeated")), "repeated-ids")
    marked = conformed.join(repeated, "id", "left")
    single = F.col("id").isNotNull() & F.col("_repeated").isNull()
    # Rows without an id are rejected anyway, but their copies count once too.
    distinct_rows = marked.where(~single).drop("_repeated").dropDuplicates(names + ["_out_of_range"])
    conflicts = (distinct_rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
                 .where("_rows > 1").select("id", F.lit(True).alias("_shared")))
    all_rows = (marked.where(single).withColumn("_shared", F.lit(None).cast("boolean")).drop("_repeated")
                .unionByName(distinct_rows.join(conflicts, "id", "left")))
    ranges = F.filter(F.split("_out_of_range", ","), lambda x: x != "")
    reasons = F.concat(rule_violations(table, ranges), F.when(F.col("_shared"), F.array(F.lit("duplicate_id:id")))
                       .otherwise(F.array().cast("array<string>")))
    all_rows = all_rows.withColumn("_reasons", reasons)

    accepted = fill_audit(all_rows.where(F.size("_reasons") == 0).select(*names), now)
    quarantine = (all_rows.where(F.size("_reasons") > 0)
                  .select(*names, F.col("_reasons").alias("reasons"),
                          F.array_join("_reasons", ",").alias("reason")))
    return LoadResult(accepted, quarantine)


def read_and_load(spark: SparkSession, source_dir: str, table: str, now: dt.datetime | Column) -> LoadResult:
    """Read ``<source_dir>/<delivered name>.parquet`` and load it."""
    path = f"{source_dir.rstrip('/')}/{SOURCE_NAMES[table]}.parquet"
    return load_raw(read_source(spark, path), table, now)
