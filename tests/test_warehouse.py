"""The stored warehouse: refreshes against a change-at-a-time fold and against
dimensions and facts rebuilt from the final raw tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailstar import catalog, jobs, warehouse
from retailstar.plans.star import build_dim_customers, clean_categories, product_attributes, sales_lines
from retailstar.schemas import DIM_PRODUCTS_COLUMNS, FEED_NAMES
from retailstar.sources.feeds import read_feed
from tests.brute import apply_feed
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

NOW, LATER = jobs.SNAPSHOT_NOW, dt.datetime(2026, 7, 15, 12)
AS_OF = jobs.SNAPSHOT_AS_OF
#: Fact columns that don't depend on when a line was last written.
FIXED = ["order_id", "order_items_id", "order_date", "order_status", "product_id", "quantity", "unit_price",
         "discounts", "discounts_flag", "gross_amount", "net_amount", "order_size"]


def everything(spark):
    return {name: sorted(map(str, warehouse.read(spark, name).collect())) for name in warehouse.OBJECTS}


def keys_of(spark):
    return {name: dict(warehouse.read(spark, name).select(t.id, t.key).collect()) for name, t in warehouse.KEYED.items()}


def check_star(spark, src, start):
    """The stored tables are right for all feeds; ``start`` are the keys before them."""
    for table in FEED_NAMES:
        base = [r.asDict() for r in jobs._load(spark, src, table, NOW).collect()]
        changed: set = set()
        final = apply_feed(table, base, [r.asDict() for r in read_feed(spark, src, table).collect()], changed)
        assert_same_rows(rows_of_spark(warehouse.read(spark, f"raw.{table}")), [tuple(r.values()) for r in final.values()])
        if table == "products":
            members = [i for i in final if i in start["analytics.dim_products"] or i in changed]
    raw = {t: warehouse.read(spark, f"raw.{t}") for t in FEED_NAMES}
    dims = {t: warehouse.read(spark, f"analytics.dim_{t}") for t in ("customers", "products")}
    expected = build_dim_customers(raw["customers"], AS_OF)
    assert_same_rows(rows_of_spark(dims["customers"], expected.columns[1:]), rows_of_spark(expected, expected.columns[1:]))
    expected = product_attributes(raw["products"].where(F.col("id").isin(members)), clean_categories(raw["category"]), NOW, how="left")
    assert_same_rows(rows_of_spark(dims["products"], DIM_PRODUCTS_COLUMNS[1:-1]), rows_of_spark(expected, DIM_PRODUCTS_COLUMNS[1:-1]))
    expected = sales_lines(raw["orders"], raw["order_items"], dims["customers"], dims["products"])
    assert_same_rows(rows_of_spark(warehouse.read(spark, "analytics.fact_sales"), FIXED), rows_of_spark(expected, FIXED))
    for name, keys in keys_of(spark).items():
        assert len(set(keys.values())) == len(keys)
        top = max(start[name].values())
        assert all(key == start[name][i] if i in start[name] else key > top for i, key in keys.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshes_build_on_each_other(spark, scale, monkeypatch):
    monkeypatch.setattr(catalog, "BUCKET_IDS", 500)  # several buckets, although the tables are small
    src = data_dir(scale)
    for table in FEED_NAMES:
        warehouse.store_raw(spark, src, table, NOW)
    warehouse.store_star(spark, AS_OF, NOW)
    start = keys_of(spark)
    # In three parts, the latest changes first, so that the others all arrive late.
    feeds = {t: read_feed(spark, src, t) for t in FEED_NAMES}
    low, high = feeds["orders"].approxQuantile("change_seq", [0.3, 0.7], 0)
    for low, high in ((high, 2 ** 62), (low, high), (-1, low)):
        part = {t: f.where((F.col("change_seq") > low) & (F.col("change_seq") <= high)) for t, f in feeds.items()}
        warehouse.refresh(spark, part, AS_OF, LATER)
    check_star(spark, src, start)
    before = everything(spark)
    warehouse.refresh(spark, feeds, AS_OF, dt.datetime(2026, 8, 1))
    assert everything(spark) == before
    stamps = {r[0] for r in warehouse.read(spark, "analytics.dim_products").select("dim_products_updated").distinct().collect()}
    assert stamps == {NOW, LATER}


def made_up(row, action, seq, is_update=False, **values):
    return row | {"stream_action": action, "is_update": is_update, "change_seq": seq} | values


def test_only_touched_buckets_are_written_and_views_follow(spark, sf001_dir, monkeypatch):
    monkeypatch.setattr(catalog, "BUCKET_IDS", 200)
    jobs.run_full_build(spark, sf001_dir)
    view = spark.table("reports.discount_flag_view").agg(F.sum("unit_sold"))
    units = view.first()[0]
    fact = warehouse.read(spark, "analytics.fact_sales")
    line = fact.where("quantity > 0").orderBy("order_items_id").first()
    assert spark.sql("SHOW PARTITIONS raw.order_items").count() > 3
    files = {name: set(spark.table(name).inputFiles()) for name in warehouse.OBJECTS}
    item = warehouse.read(spark, "raw.order_items").where(F.col("id") == line.order_items_id).first().asDict()
    schema = read_feed(spark, sf001_dir, "order_items").schema
    rows = [made_up(item, "DELETE", 10 ** 9, True), made_up(item, "INSERT", 10 ** 9, True, quantity=line.quantity + 1000)]
    warehouse.refresh(spark, {"order_items": spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)}, AS_OF, NOW)
    for name, old in files.items():
        left = old - set(spark.table(name).inputFiles())
        buckets = {file.rsplit("/", 2)[1] for file in left}
        touched = name in ("raw.order_items", "analytics.fact_sales")
        width = int(catalog.properties(spark, name)["width"])
        assert buckets == ({f"bucket={line.order_items_id // width}"} if touched else set())
    assert spark.table("reports.discount_flag_view").agg(F.sum("unit_sold")).first()[0] == units + 1000


def test_keys_are_never_issued_again(spark, sf001_dir):
    """A customer arrives, leaves and returns, while another one arrives."""
    jobs.run_full_build(spark, sf001_dir)
    top = max(keys_of(spark)["analytics.dim_customers"].values())
    schema = read_feed(spark, sf001_dir, "customers").schema
    like = warehouse.read(spark, "raw.customers").first().asDict()
    seen = []
    for seq, changes in enumerate([[("INSERT", 9_000_001)], [("DELETE", 9_000_001)], [("INSERT", 9_000_002)], [("INSERT", 9_000_001)]]):
        rows = [made_up(like, action, 10 ** 9 + seq, id=i) for action, i in changes]
        warehouse.refresh(spark, {"customers": spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)}, AS_OF, NOW)
        seen.append({i: key - top for i, key in keys_of(spark)["analytics.dim_customers"].items() if i > 9_000_000})
    assert seen == [{9_000_001: 1}, {}, {9_000_002: 2}, {9_000_001: 1, 9_000_002: 2}]


def test_a_rebuilt_dimension_rebuilds_the_fact(spark, sf001_dir):
    jobs.refreshed_fact_sales(spark, sf001_dir)
    dims = jobs.dim_customers(spark, sf001_dir).select("customer_key", "customer_name")
    fact = warehouse.read(spark, "analytics.fact_sales").where("customer_name is not null").select("customer_key", "customer_name")
    assert fact.join(dims, ["customer_key", "customer_name"], "left_anti").count() == 0
    assert warehouse.holds_star(spark, sf001_dir, AS_OF, refreshed=False)


def test_rejected_changes_are_kept(spark, sf001_dir):
    jobs.load_raw_products(spark, sf001_dir)
    schema = read_feed(spark, sf001_dir, "products").schema
    like = warehouse.read(spark, "raw.products").first().asDict()
    row = made_up(like, "INSERT", 10 ** 9, id=9_000_001, product_name="x" * 101)  # longer than the shop allows
    warehouse.merge_feed(spark, "products", spark.createDataFrame([tuple(row[c] for c in schema.names)], schema), "made-up")
    assert warehouse.read(spark, "raw.products").where("id = 9000001").isEmpty()
    kept = spark.table("raw.products_rejected_changes").where("id = 9000001").first()
    assert (kept.reason, kept.product_name) == ("too_long:product_name", "x" * 101)


def test_a_refresh_can_be_undone(spark, sf001_dir):
    jobs.run_full_build(spark, sf001_dir)
    feeds = {t: read_feed(spark, sf001_dir, t) for t in FEED_NAMES}
    half = feeds["orders"].approxQuantile("change_seq", [0.5], 0)[0]
    first = warehouse.refresh(spark, {t: f.where(F.col("change_seq") <= half) for t, f in feeds.items()}, AS_OF, NOW)
    before, keys = everything(spark), keys_of(spark)
    later = {t: f.where(F.col("change_seq") > half) for t, f in feeds.items()}
    last = warehouse.refresh(spark, later, AS_OF, NOW)
    after, issued = everything(spark), keys_of(spark)
    assert after != before
    with pytest.raises(ValueError):
        warehouse.roll_back(spark, first)
    for _ in range(2):
        warehouse.roll_back(spark, last)
        assert everything(spark) == before
    warehouse.refresh(spark, later, AS_OF, NOW)
    raw = [name for name in after if name.startswith("raw.")]
    assert {n: everything(spark)[n] for n in raw} == {n: after[n] for n in raw}
    for name, again in keys_of(spark).items():
        assert again.keys() == issued[name].keys()
        assert not {again[i] for i in again.keys() - keys[name].keys()} & set(issued[name].values())
