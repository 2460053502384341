"""Sinks: the warehouse layers in Spark's session catalog.

Tables that merges change are partitioned by ranges of their id, ``bucket``.
New versions of buckets go to folders of their own, and the catalog's partition
then points there. A merge therefore writes only the buckets it touches, a job
that fails leaves the old rows in place, and files that a reader has open stay.
Folders of earlier versions remain until the warehouse's own clean-up.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("raw", "analytics", "reports")
#: Ids per bucket, at least; a large table gets wider buckets, so that it has at most MOST_BUCKETS of them.
BUCKET_IDS, MOST_BUCKETS = 100_000, 5_000
#: A merge into more buckets than this leaves their other rows in the tasks that read them, unless a bucket has MOST_FILES by now.
FEW_BUCKETS, MOST_FILES = 8, 10
#: Changed ids that such a merge sends to all executors at a time.
IDS_AT_ONCE = 1_000_000


def create_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def new_version(spark: SparkSession, name: str) -> str:
    """A folder in the warehouse for new rows of table ``name``."""
    layer, table = name.split(".")
    create_layers(spark, (layer,))
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/versions/{layer}/{table}/{uuid.uuid4().hex}"


def _same_columns(spark: SparkSession, name: str, schema: T.StructType) -> bool:
    return spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] == [
        (f.name, f.dataType) for f in schema]


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` by the rows of ``df`` and return it as written.

    The rows go to a new folder first and the table then points there, so a
    table can be replaced by rows derived from itself.
    """
    spark = df.sparkSession
    path = new_version(spark, name)
    df.write.parquet(path)
    if _same_columns(spark, name, df.schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)


def append_rows(df: DataFrame, name: str, partitioned_by: list[str]) -> None:
    """Add rows to table ``name``, which is created if missing."""
    spark = df.sparkSession
    writer = df.write.mode("append").format("parquet").partitionBy(*partitioned_by)
    if not spark.catalog.tableExists(name):
        writer = writer.option("path", new_version(spark, name))
    writer.saveAsTable(name)


# --- tables in buckets ----------------------------------------------------------

def properties(spark: SparkSession, name: str) -> dict[str, str]:
    """What was noted about table ``name``; nothing if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def note(spark: SparkSession, name: str, **about: str | int) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(f'{k!r} = {str(v)!r}' for k, v in about.items())})")


def bucket_width(least_id: int | None, largest_id: int | None) -> int:
    """Ids per bucket of a table whose ids lie in this range."""
    return max(BUCKET_IDS, ((largest_id or 0) - (least_id or 0)) // MOST_BUCKETS + 1)


def with_bucket(df: DataFrame, key: str, width: int) -> DataFrame:
    return df.withColumn("bucket", F.expr(f"{key} div {width}"))


def _write_buckets(df: DataFrame, path: str) -> dict[int, str]:
    """Add rows with a ``bucket``, which were dealt by it, to a version, and return the folder of each bucket there."""
    df.write.mode("append").partitionBy("bucket").option("compression", "zstd").parquet(path)
    folders = {file.rsplit("/", 1)[0] for file in df.sparkSession.read.schema(df.schema).parquet(path).inputFiles()}
    return {int(folder.rsplit("=", 1)[1]): folder for folder in folders if "bucket=" in folder}


def dealt(df: DataFrame, key: str, width: int, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rows with their ``bucket``, those of a bucket together; Spark splits large buckets over several tasks.
    ``finish`` adds columns that follow from the others, which therefore need not be shuffled."""
    rows = with_bucket(df, key, width).hint("rebalance", "bucket")
    return with_bucket(finish(rows), key, width) if finish else rows


def point_buckets(spark: SparkSession, name: str, folders: dict[int, str], gone: set[int]) -> None:
    """Let buckets of table ``name`` point to ``folders``; those in ``gone`` hold no rows any more."""
    known = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    added = " ".join(f"PARTITION (bucket={b}) LOCATION '{folder}'" for b, folder in folders.items() if b not in known)
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {added}")
    for bucket in folders.keys() & known:
        spark.sql(f"ALTER TABLE {name} PARTITION (bucket={bucket}) SET LOCATION '{folders[bucket]}'")
    dropped = ", ".join(f"PARTITION (bucket={b})" for b in gone & known)
    if dropped:
        spark.sql(f"ALTER TABLE {name} DROP {dropped}")
    spark.catalog.refreshTable(name)


def store_in_buckets(df: DataFrame, name: str, key: str, width: int, finish: Callable[[DataFrame], DataFrame] | None = None,
                     **about: str | int) -> DataFrame:
    """Replace table ``name`` by ``df`` in buckets of ``width`` ids, with notes ``about`` it; ``finish`` as in :func:`dealt`."""
    spark = df.sparkSession
    rows = dealt(df, key, width, finish)
    path = new_version(spark, name)
    folders = _write_buckets(rows, path)
    known: set[int] = set()
    if _same_columns(spark, name, rows.schema):
        known = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (bucket) LOCATION '{path}'")
    point_buckets(spark, name, folders, known - folders.keys())
    note(spark, name, width=width, **about)
    return stored(spark, name)


def stored(spark: SparkSession, name: str, buckets: list[int] | None = None) -> DataFrame:
    """The rows of a table in buckets, or of some of its buckets only."""
    table = spark.table(name)
    return (table if buckets is None else table.where(F.col("bucket").isin(buckets))).drop("bucket")


def _bucket_of(file: str) -> int:
    """The bucket whose folder a file lies in."""
    return int(file.rsplit("/", 2)[1].split("=")[1])


def bucket_folders(spark: SparkSession, name: str, buckets: list[int]) -> dict[int, str | None]:
    """The folder that each of these buckets has now; None where it has no rows."""
    files = spark.table(name).where(F.col("bucket").isin(buckets)).inputFiles()
    folders = {_bucket_of(f): f.rsplit("/", 1)[0] for f in files}
    return {b: folders.get(b) for b in buckets}


def replace_buckets(df: DataFrame, name: str, key: str, buckets: list[int]) -> None:
    """Replace some ``buckets`` of table ``name`` by the rows ``df``, which belong there."""
    spark = df.sparkSession
    width = int(properties(spark, name)["width"])
    folders = _write_buckets(dealt(df, key, width), new_version(spark, name))
    point_buckets(spark, name, folders, set(buckets) - folders.keys())


def merge_buckets(rows: DataFrame, ids: DataFrame, name: str, key: str, buckets: list[int]) -> None:
    """Let the ids in ``ids`` (column ``id``) have exactly the ``rows`` in table ``name``; all lie in ``buckets``.

    In a few buckets all rows are dealt anew. In many, only the new rows are, and
    each bucket gets a file more; once it has many files, it is dealt anew as well.
    """
    spark = rows.sparkSession
    width = int(properties(spark, name)["width"])
    files = Counter(_bucket_of(file) for file in spark.table(name).where(F.col("bucket").isin(buckets)).inputFiles())
    staying = [b for b in buckets if files[b] < MOST_FILES]
    staying = staying if len(staying) > FEW_BUCKETS else []
    folders = {}
    for merge, chosen in ((_merge_beside, staying), (_merge_anew, list(set(buckets) - set(staying)))):
        if chosen:
            within = [df.where(F.expr(f"{column} div {width}").isin(chosen)) for df, column in ((rows, key), (ids, "id"))]
            folders |= merge(*within, name, key, chosen, width)
    point_buckets(spark, name, folders, set(buckets) - folders.keys())


def _merge_anew(rows: DataFrame, ids: DataFrame, name: str, key: str, buckets: list[int], width: int) -> dict[int, str]:
    """Write merged buckets from old rows, new rows and ids that meet in ranges of the key.

    So a row moves once, however many ids there are, and each task sorts its range
    once and holds no more than the rows of one id beyond that.
    """
    spark = rows.sparkSession
    current = stored(spark, name, buckets)
    together = (current.withColumn("_from", F.lit(0)).unionByName(rows.select(*current.columns, F.lit(1).alias("_from")))
                .unionByName(ids.select(F.col("id").alias(key), F.lit(2).alias("_from")), allowMissingColumns=True))
    last = F.max("_from").over(Window.partitionBy("bucket", key))
    merged = with_bucket(together.repartitionByRange(key), key, width).withColumn("_last", last).where("_from = 1 OR _last = 0")
    return _write_buckets(merged.select(*current.columns, "bucket"), new_version(spark, name))


def _merge_beside(rows: DataFrame, ids: DataFrame, name: str, key: str, buckets: list[int], width: int) -> dict[int, str]:
    """Write merged buckets with the new rows in files of their own, so that the old rows are not shuffled.

    The ids to leave out go to all executors, for as many buckets at a time as hold
    :data:`IDS_AT_ONCE`; that bounds the memory they take, however large the table is.
    """
    spark = rows.sparkSession
    path = new_version(spark, name)
    columns = stored(spark, name).columns
    folders = _write_buckets(dealt(rows.select(*columns), key, width), path)
    bucket = F.expr(f"id div {width}")
    changed = {r[0]: r[1] for r in ids.groupBy(bucket).count().collect()}
    groups, held = [[]], 0
    for b in sorted(buckets):
        held += changed.get(b, 0)
        if groups[-1] and held > IDS_AT_ONCE:
            groups.append([])
            held = changed.get(b, 0)
        groups[-1].append(b)
    for group in groups:
        gone = F.broadcast(ids.where(bucket.isin(group)).select(F.col("id").alias(key)))
        kept = stored(spark, name, group).join(gone, key, "left_anti").select(*columns)
        folders |= _write_buckets(with_bucket(kept, key, width), path)
    return folders
