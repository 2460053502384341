"""Change feeds: each row is a full raw image plus ``stream_action``
(INSERT = new image, DELETE = old image), ``is_update`` (true on both halves
of an update) and ``change_seq`` (commit order shared by all feeds)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.schemas import FEED_NAMES, feed_schema


def feed_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{FEED_NAMES[table]}.parquet"


def _typed(df: DataFrame, field: T.StructField) -> Column:
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return F.col(field.name)
    return F.col(field.name).try_cast(field.dataType).alias(field.name)


def conform_feed(df: DataFrame, table: str) -> DataFrame:
    """Select the feed's declared columns in order with declared types, money as delivered."""
    return df.select(*[_typed(df, f) for f in feed_schema(table).fields])


def read_feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Batch read of a whole change feed.

    Money stays as delivered: the load rules must see a price that is out of
    range, which a cast would turn into NULL.
    """
    return conform_feed(spark.read.parquet(feed_path(source_dir, table)), table)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_feed_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a feed folder (or file pattern) with its declared schema.

    A file stream watches a folder; a feed delivered as one file is read
    through a pattern matching that file. The stream's checkpoint remembers
    which files were consumed, so each delivered file is read once across
    restarts.
    """
    if _is_file(spark, path):
        path = f"{path}*"
    reader = spark.readStream.schema(feed_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
