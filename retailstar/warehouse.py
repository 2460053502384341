"""The stored warehouse and its refresh from change feeds.

``raw.*`` and ``analytics.*`` are stored once from a delivery and from then on
changed in place: a refresh starts from what the last one stored, recomputes
only ids that a change can affect, and rewrites only the buckets they lie in.
Batch jobs and the streaming job call the same :func:`refresh`.

Every feed row is also kept in ``raw.<table>_changes``, with the row that an id
had when it was loaded. The final row of a touched id always follows from that
whole history, so a change that arrives after later ones, or twice, leaves the
tables right. Rows that break a load rule stay there too, with the reason, and
``raw.<table>_rejected_changes`` shows them.

A surrogate key is never given to a second id: the highest one issued is noted
with the table before new keys are used, and ``<table>_retired_keys`` holds the
keys of rows that left, for the case that they return.

``<table>_versions`` notes where the buckets lay that a refresh replaced, so that
:func:`roll_back` can undo it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import catalog
from retailstar.operators.changes import assemble_checked, check_feed, resolve_changes, resolved_state
from retailstar.operators.keys import continue_keys
from retailstar.plans.star import (build_dim_customers, build_dim_products, clean_categories, customer_attributes,
                                   numbered_lines, product_attributes, sales_lines, with_amounts)
from retailstar.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_SALES_COLUMNS, FEED_NAMES, RAW_TABLES, SOURCE_NAMES
from retailstar.scratch import written
from retailstar.sources.raw import read_and_load, read_source

#: Place of an id's loaded row in its history: before every change.
LOADED = -2 ** 63


@dataclass(frozen=True)
class Keyed:
    """A table with surrogate keys: its source id, the key, all columns and the raw
    table that its ids come from. ``written`` columns hold values as of a row's last
    write and stay as they are while its other columns do."""

    id: str
    key: str
    columns: list[str]
    source: str
    written: tuple[str, ...] = ()


KEYED = {
    "analytics.dim_customers": Keyed("customer_id", "customer_key", DIM_CUSTOMERS_COLUMNS, "customers"),
    "analytics.dim_products": Keyed("product_id", "product_key", DIM_PRODUCTS_COLUMNS, "products", ("dim_products_updated",)),
    "analytics.fact_sales": Keyed("order_items_id", "sales_key", FACT_SALES_COLUMNS, "order_items",
                                  ("customer_name", "product_name", "cost_amount", "net_profit_amount")),
}
OBJECTS = [*(f"raw.{t}" for t in FEED_NAMES), *KEYED]
#: The raw tables that a dimension is built from; the fact needs both dimensions and all raw tables.
DIMENSIONS = {"analytics.dim_customers": ["customers"], "analytics.dim_products": ["products", "category"]}


def read(spark: SparkSession, name: str) -> DataFrame:
    """The current rows of a stored table."""
    return catalog.stored(spark, name)


def at_once(steps: dict[str, Callable]) -> dict:
    """Results of steps that don't depend on each other. Each is a few Spark jobs,
    so two at a time leave fewer cores waiting; more would fill the driver with plans."""
    with ThreadPoolExecutor(2) as pool:
        started = {name: pool.submit(step) for name, step in steps.items()}
        return {name: step.result() for name, step in started.items()}


# --- storing a delivery ----------------------------------------------------------

def delivery_id(spark: SparkSession, source_dir: str, table: str) -> str:
    """Tells deliveries of a table apart: its path, size and latest change."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{SOURCE_NAMES[table]}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{path} {files.getContentSummary(path).getLength()} {files.getFileStatus(path).getModificationTime()}"


def store_raw(spark: SparkSession, source_dir: str, table: str, now: dt.datetime) -> DataFrame:
    """Replace a raw table that has a change feed, and its quarantine, by a delivery."""
    result = read_and_load(spark, source_dir, table, now)
    catalog.replace_table(result.quarantine, f"raw.{table}_quarantine")
    source = read_source(spark, f"{source_dir.rstrip('/')}/{SOURCE_NAMES[table]}.parquet")
    ids = source.agg(F.min("id").cast("bigint"), F.max("id").cast("bigint")).first()
    return catalog.store_in_buckets(result.accepted, f"raw.{table}", "id", catalog.bucket_width(*ids),
                                    delivery=delivery_id(spark, source_dir, table), load=uuid.uuid4().hex, refreshed="no", undone="")


def holds_delivery(spark: SparkSession, source_dir: str, table: str) -> bool:
    """Whether the raw table comes from this delivery, refreshed since or not."""
    return catalog.properties(spark, f"raw.{table}").get("delivery") == delivery_id(spark, source_dir, table)


def store_star(spark: SparkSession, as_of: dt.date | None, now: dt.datetime | None, only: str | None = None) -> None:
    """Build both dimensions and the fact from the stored raw tables and replace
    them together, so that the fact never points to keys of an older dimension.
    ``only`` names a dimension to store alone, while there is no fact."""
    sources = DIMENSIONS.get(only, FEED_NAMES)
    raw = {t: read(spark, f"raw.{t}") for t in sources}
    loads = " ".join(catalog.properties(spark, f"raw.{t}")["load"] for t in sources)

    def store(name: str, rows: DataFrame, finish: Callable | None = None) -> DataFrame:
        table = KEYED[name]
        width = int(catalog.properties(spark, f"raw.{table.source}")["width"])
        kept = catalog.store_in_buckets(rows, name, table.id, width, finish, loads=loads, as_of=as_of, refreshed="no", built=uuid.uuid4().hex)
        catalog.note(spark, name, issued=kept.agg(F.max(table.key)).first()[0] or 0, undone="")
        if not spark.catalog.tableExists(f"{name}_retired_keys"):
            none = spark.createDataFrame([], "id long, key long, built string, refresh string, bucket long")
            catalog.append_rows(none, f"{name}_retired_keys", ["built", "refresh", "bucket"])
        return kept

    build = {"analytics.dim_customers": lambda: build_dim_customers(raw["customers"], as_of),
             "analytics.dim_products": lambda: build_dim_products(raw["products"], raw["category"], now)}
    dims = at_once({name: lambda name=name: store(name, build[name]()) for name in ([only] if only else DIMENSIONS)})
    if not only:
        store("analytics.fact_sales", numbered_lines(raw["orders"], raw["order_items"], *(dims[name] for name in DIMENSIONS)), with_amounts)


def holds_star(spark: SparkSession, source_dir: str, as_of: dt.date | None, refreshed: bool, only: str | None = None) -> bool:
    """Whether the stored star, or ``only`` one dimension, was built from this delivery as of this date; with ``refreshed``
    off, also whether nothing was merged since."""
    sources = DIMENSIONS.get(only, FEED_NAMES)
    tables = [catalog.properties(spark, f"raw.{t}") for t in sources]
    loads = " ".join(t.get("load", "") for t in tables)
    star = [catalog.properties(spark, name) for name in ([only] if only else KEYED)]
    return (all(holds_delivery(spark, source_dir, t) for t in sources)
            and all(t.get("loads") == loads and t.get("as_of") == str(as_of) for t in star)
            and (refreshed or all(t.get("refreshed") == "no" for t in [*tables, *star])))


def has_fact(spark: SparkSession) -> bool:
    return spark.catalog.tableExists("analytics.fact_sales")


def ensure_star(spark: SparkSession, source_dir: str, as_of: dt.date | None, now: dt.datetime, refreshed: bool = False,
                only: str | None = None) -> None:
    """Store a delivery and its star unless the warehouse holds them. ``refreshed``
    also accepts one that changes were merged into. A job that needs ``only`` one
    dimension stores no sales for it; once there is a fact, all are kept together."""
    only = None if has_fact(spark) else only
    if not holds_star(spark, source_dir, as_of, refreshed, only):
        at_once({t: lambda t=t: store_raw(spark, source_dir, t, now) for t in DIMENSIONS.get(only, FEED_NAMES)})
        store_star(spark, as_of, now, only)


# --- merging changes -------------------------------------------------------------

def buckets_of(ids: DataFrame, width: int) -> list[int]:
    """The buckets that ``ids`` (column ``id``) lie in; never more than a table has, plus new ones."""
    return [r[0] for r in ids.select(F.expr(f"id div {width}")).distinct().collect()]


def change_history(spark: SparkSession, table: str, buckets: list[int] | None = None) -> DataFrame:
    """All feed rows merged into a raw table since it was loaded, copies once, and
    the loaded row of each id among them, as an INSERT at :data:`LOADED`."""
    about = catalog.properties(spark, f"raw.{table}")
    rows = spark.table(f"raw.{table}_changes").where((F.col("load") == about["load"]) & ~F.col("refresh").isin(about["undone"].split()))
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    return rows.drop("load", "refresh", "bucket").dropDuplicates(["change_seq", "id", "stream_action"])


def merge_feed(spark: SparkSession, table: str, feed: DataFrame, refresh: str) -> DataFrame | None:
    """Merge feed rows into ``raw.<table>`` in place. Returns the ids they name
    (column ``id``), or None if there are none."""
    name, columns = f"raw.{table}", RAW_TABLES[table].column_names
    about = catalog.properties(spark, name)
    width = int(about["width"])
    delivered = written(check_feed(feed, table), "feed")
    buckets = buckets_of(delivered, width)
    if not buckets:
        return None
    ids = delivered.select("id").distinct()
    current = catalog.stored(spark, name, buckets)
    first_touched = current.join(ids, "id", "left_semi")
    if spark.catalog.tableExists(f"{name}_changes"):
        first_touched = first_touched.join(change_history(spark, table, buckets).select("id"), "id", "left_anti")
    loaded = first_touched.select(*columns, F.lit("INSERT").alias("stream_action"), F.lit(False).alias("is_update"),
                                  F.lit(LOADED).alias("change_seq"), F.lit(None).cast("string").alias("reason"))
    log = catalog.with_bucket(delivered.unionByName(loaded), "id", width).select(
        "*", F.lit(about["load"]).alias("load"), F.lit(refresh).alias("refresh"))
    catalog.append_rows(log.drop("bucket").withColumn("bucket", F.expr(f"id div {width}")), f"{name}_changes", ["load", "refresh", "bucket"])
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name}_rejected_changes AS SELECT * FROM {name}_changes WHERE reason IS NOT NULL")

    history = change_history(spark, table, buckets).join(ids, "id", "left_semi")
    final = resolved_state(resolve_changes(assemble_checked(history, table))).where("final_img is not null").select("final_img.*")
    _replace(spark, name, "id", written(final.select(*columns), "final"), ids, buckets, refresh)
    return ids


def _replace(spark: SparkSession, name: str, key: str, rows: DataFrame, ids: DataFrame, buckets: list[int], refresh: str) -> None:
    """Replace the rows of ``ids`` in a stored table by ``rows`` and note where the old buckets lie."""
    before = catalog.properties(spark, name)["refreshed"]
    old = [(bucket, folder, before, refresh) for bucket, folder in catalog.bucket_folders(spark, name, buckets).items()]
    if before != refresh:  # otherwise a refresh goes on that has noted the first state already
        catalog.append_rows(spark.createDataFrame(old, "bucket long, folder string, before string, refresh string"), f"{name}_versions", ["refresh"])
    catalog.note(spark, name, refreshed=refresh)
    catalog.merge_buckets(rows, ids, name, key, buckets)


def merge_rows(spark: SparkSession, name: str, rows: DataFrame, touched: DataFrame, refresh: str) -> DataFrame:
    """Let the ids in ``touched`` have exactly the ``rows`` in a table with
    surrogate keys. An id keeps the key it was ever given; others get keys above
    all issued ones. Returns the ids that entered or left the table."""
    table, about = KEYED[name], catalog.properties(spark, name)
    buckets = buckets_of(touched, int(about["width"]))
    current = catalog.stored(spark, name, buckets)
    ids = touched.select(F.col("id").alias(table.id)).distinct()
    before = written(current.join(ids, table.id, "left_semi"), "before")
    retired = (spark.table(f"{name}_retired_keys").where((F.col("built") == about["built"]) & F.col("bucket").isin(buckets)
                                                             & ~F.col("refresh").isin(about["undone"].split()))
               .select(F.col("id").alias(table.id), F.col("key").alias(table.key), F.lit(False).alias("present")))
    keys = (before.select(table.id, table.key, F.lit(True).alias("present")).unionByName(retired.join(ids, table.id, "left_semi"))
            .groupBy(table.id).agg(F.max(table.key).alias(table.key), F.max("present").alias("present")))
    # One row per touched id that is or was there: its new row (null if gone) and its key.
    packed = rows.select(F.col(table.id), F.struct(*[c for c in table.columns if c != table.key]).alias("row"))
    merged = written(packed.join(keys, table.id, "full"), "merged")
    fresh = merged.where(f"row is not null and {table.key} is null").select("row.*")
    count = fresh.count()
    kept = merged.where(f"row is not null and {table.key} is not null").select("row.*", table.key)
    if count:
        # Noted before they are used: a job that fails here leaves a gap, never a key issued twice.
        catalog.note(spark, name, issued=int(about["issued"]) + count)
        order = ["order_id", table.id] if "order_id" in table.columns else [table.id]
        kept = kept.unionByName(continue_keys(fresh, int(about["issued"]), order, table.key))
    gone = merged.where("row is null and present").select(F.lit(about["built"]).alias("built"), F.lit(refresh).alias("refresh"),
                                                          F.expr(f"{table.id} div {about['width']}").alias("bucket"),
                                                          F.col(table.id).alias("id"), F.col(table.key).alias("key"))
    catalog.append_rows(gone, f"{name}_retired_keys", ["built", "refresh", "bucket"])
    if table.written:
        rest = F.struct(*[c for c in table.columns if c not in table.written])
        old = before.select(table.id, rest.alias("old"), F.struct(*table.written).alias("old_written"))
        same = rest.eqNullSafe(F.col("old"))
        kept = kept.join(old, table.id, "left").select(
            *[F.when(same, F.col(f"old_written.{c}")).otherwise(F.col(c)).alias(c) if c in table.written else c for c in table.columns])
    _replace(spark, name, table.id, written(kept.select(*table.columns), "renewed"), touched, buckets, refresh)
    return merged.where("(row is not null) <> coalesce(present, false)").select(F.col(table.id).alias("id"))


def refresh_customers(spark: SparkSession, touched: DataFrame, as_of: dt.date | None, refresh: str) -> DataFrame:
    """Bring the dimension rows of touched customers up to date."""
    rows = customer_attributes(read(spark, "raw.customers").join(touched, "id", "left_semi"), as_of)
    return merge_rows(spark, "analytics.dim_customers", rows, touched, refresh)


def refresh_products(spark: SparkSession, touched: DataFrame | None, now: dt.datetime | None, refresh: str) -> DataFrame | None:
    """Bring the dimension rows of touched products, and of products whose
    category has another name by now, up to date.

    A product without a category enters only if a change added or replaced it.
    """
    names = written(clean_categories(read(spark, "raw.category")), "categories")
    dim = read(spark, "analytics.dim_products").select("product_id", "category_id", "category_name")
    renamed = (dim.join(names.select("category_id", F.col("category_name").alias("name")), "category_id", "left")
               .where(~F.col("name").eqNullSafe(F.col("category_name"))).select(F.col("product_id").alias("id")))
    if touched is not None:
        stay = touched.join(dim.select(F.col("product_id").alias("id")), "id", "left_semi")
        state = resolve_changes(assemble_checked(change_history(spark, "products").join(touched, "id", "left_semi"), "products"))
        changed = state.where(F.col("reset").isNotNull() | (F.col("first_insert.change_seq") > LOADED)).select("id")
        members = stay.unionByName(changed).unionByName(renamed).distinct()
        touched = touched.unionByName(renamed)
    else:
        members = touched = renamed
    touched, members = written(touched.distinct(), "touched"), written(members, "members")
    if touched.isEmpty():
        return None
    rows = product_attributes(read(spark, "raw.products").join(members, "id", "left_semi"), names, now, how="left")
    return merge_rows(spark, "analytics.dim_products", rows, touched, refresh)


def refresh_sales(spark: SparkSession, touched: dict[str, DataFrame | None], moved_customers: DataFrame | None,
                  moved_products: DataFrame | None, refresh: str) -> None:
    """Bring the fact rows up to date of order lines that changed themselves, or
    whose order changed, or whose customer or product entered or left its dimension."""
    orders, items = read(spark, "raw.orders"), read(spark, "raw.order_items")
    none = items.select("id").limit(0)
    changed_orders = touched.get("orders") if touched.get("orders") is not None else none
    if moved_customers is not None:
        changed_orders = changed_orders.unionByName(orders.join(moved_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select("id"))
    changed_items = touched.get("order_items") if touched.get("order_items") is not None else none
    lines = items.select("id", "order_id", "product_id")
    by_order = lines.join(changed_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").select("id")
    affected = changed_items.unionByName(by_order)
    if moved_products is not None:
        affected = affected.unionByName(lines.join(moved_products.select(F.col("id").alias("product_id")), "product_id", "left_semi").select("id"))
    affected = written(affected.distinct(), "affected")
    if affected.isEmpty():
        return
    lines = written(items.join(affected, "id", "left_semi"), "lines")
    orders = orders.join(lines.select(F.col("order_id").alias("id")), "id", "left_semi")
    rows = sales_lines(orders, lines, read(spark, "analytics.dim_customers"), read(spark, "analytics.dim_products"))
    merge_rows(spark, "analytics.fact_sales", rows, affected, refresh)


def refresh(spark: SparkSession, feeds: dict[str, DataFrame], as_of: dt.date | None = None, now: dt.datetime | None = None) -> str:
    """Merge change feeds into the stored warehouse: raw tables, then dimensions,
    then the fact, if one is stored. Returns the name of this refresh.

    ``as_of`` and ``now`` default to the current day and time. Merging the same
    rows again changes nothing, so a refresh that failed is simply repeated.
    """
    name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    touched = at_once({t: lambda t=t, feed=feed: merge_feed(spark, t, feed, name) for t, feed in feeds.items()})
    steps = {}
    if touched.get("customers") is not None:
        steps["customers"] = lambda: refresh_customers(spark, touched["customers"], as_of, name)
    if touched.get("products") is not None or touched.get("category") is not None:
        steps["products"] = lambda: refresh_products(spark, touched.get("products"), now, name)
    moved = at_once(steps)
    if has_fact(spark):
        refresh_sales(spark, touched, moved.get("customers"), moved.get("products"), name)
    return name


def roll_back(spark: SparkSession, name: str) -> None:
    """Undo refresh ``name``, the last one, in every stored table: rows and keys
    are as before, and its feed rows count as never delivered. Keys that it issued
    stay used. Undoing it twice changes nothing; an earlier refresh cannot be
    undone while later ones build on it."""
    about = {table: catalog.properties(spark, table) for table in OBJECTS}
    if any(name < a["refreshed"] != "no" for a in about.values()):
        raise ValueError(f"later refreshes build on {name}")
    for table in [t for t, a in about.items() if a["refreshed"] == name]:
        old = spark.table(f"{table}_versions").where(F.col("refresh") == name).collect()
        catalog.point_buckets(spark, table, {r.bucket: r.folder for r in old if r.folder}, {r.bucket for r in old if not r.folder})
        catalog.note(spark, table, refreshed=old[0].before, undone=f"{about[table]['undone']} {name}".strip())
