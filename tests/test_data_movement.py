"""What has to stay cheap on large tables: rows are not shuffled without need,
and the sales that a model learns from are computed once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailstar import catalog, jobs, warehouse
from retailstar.operators import keys
from retailstar.operators.changes import resolve_changes
from retailstar.plans import star
from retailstar.scratch import written
from retailstar.sources.feeds import read_feed
from retailstar.sources.raw import load_raw


def test_rows_with_an_id_of_their_own_are_checked_where_they_are_read(spark):
    rows = spark.range(0, 1000, 1, 4).select("id", F.concat(F.lit("name "), F.col("id").cast("string")).alias("category_name"))
    accepted = load_raw(rows, "category", dt.datetime(2026, 7, 1)).accepted
    places = accepted.select("id", F.spark_partition_id().alias("part")).collect()
    assert len(places) == 1000
    assert all(r.part == r.id // 250 for r in places)


def test_copies_and_shared_ids_among_single_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (3, "d"), (None, "e"), (None, "e"), (4, "x" * 101)],
                                 "id long, category_name string")
    result = load_raw(rows, "category", dt.datetime(2026, 7, 1))
    assert sorted(r.id for r in result.accepted.collect()) == [1, 2]
    assert sorted((r.id or 0, r.category_name[0], r.reason) for r in result.quarantine.collect()) == [
        (0, "e", "not_null:id"), (3, "c", "duplicate_id:id"), (3, "d", "duplicate_id:id"), (4, "x", "too_long:category_name")]


def test_columns_that_follow_from_others_are_added_after_the_shuffle(spark):
    rows = spark.range(0, 1000, 1, 4).withColumn("read_in", F.spark_partition_id())
    got = catalog.dealt(rows, "id", 100, lambda r: r.select("id", F.spark_partition_id().alias("added_in"))).select(
        "id", "bucket", "added_in", F.spark_partition_id().alias("now_in")).collect()
    assert len(got) == 1000
    assert all(r.bucket == r.id // 100 and r.added_in == r.now_in for r in got)


@pytest.mark.parametrize("job, sources", [
    (jobs.dim_products, {"category", "products"}), (jobs.refreshed_category_names, {"category", "products"}),
    (jobs.dim_customers, {"customers"}), (jobs.refreshed_dim_customers, {"customers"})])
def test_a_dimension_is_stored_without_the_sales(spark, sf001_dir, monkeypatch, job, sources):
    """Into a warehouse without a fact; once there is one, all are replaced together."""
    stored = []
    store_raw = warehouse.store_raw
    monkeypatch.setattr(warehouse, "store_raw", lambda spark, source_dir, table, now: stored.append(table) or store_raw(spark, source_dir, table, now))
    for name in warehouse.KEYED:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = job(spark, sf001_dir).count()
    assert rows and set(stored) == sources
    assert not spark.catalog.tableExists("analytics.fact_sales")
    fact = jobs.fact_sales(spark, sf001_dir)
    assert fact.join(jobs.dim_products(spark, sf001_dir), ["product_key", "product_id"], "left_anti").isEmpty()
    assert warehouse.holds_star(spark, sf001_dir, jobs.SNAPSHOT_AS_OF, refreshed=False)


def test_changes_are_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    n = F.col("id")
    changes = spark.range(0, 300, 1, 2).select(
        (n % 100).alias("id"), n.alias("change_seq"), F.when(n < 100, "DELETE").otherwise("INSERT").alias("kind"),
        F.struct(counted(n.cast("string")).alias("category_name")).alias("img"), F.lit(True).alias("valid"))
    found = resolve_changes(changes).select("id", "first_insert.*").collect()
    assert sorted((r.id, r.change_seq, r.img.category_name) for r in found) == [(i, i + 100, str(i + 100)) for i in range(100)]
    assert read.value == 300


def test_merging_replaces_exactly_the_touched_rows(spark):
    """Rows are replaced, added and removed; other buckets stay."""
    name = "analytics.merged_in_test"
    rows = spark.range(0, 1000).select("id", F.lit("old").alias("value"))
    catalog.create_layers(spark)
    catalog.store_in_buckets(rows, name, "id", 100)
    touched = spark.range(200, 1050, 10)
    catalog.merge_buckets(touched.where("id % 20 = 0").select("id", F.lit("new").alias("value")), touched, name, "id", list(range(2, 11)))
    got = [(r.id, r.value, r.bucket) for r in spark.table(name).orderBy("id").collect()]
    value = {i: "old" for i in range(1000) if i < 200 or i % 10} | {i: "new" for i in range(200, 1050, 20)}
    assert got == [(i, value[i], i // 100) for i in sorted(value)]


def test_a_merge_into_many_buckets_moves_only_new_rows(spark, monkeypatch):
    """Old rows stay in the tasks that read them until their bucket has many files."""
    name = "analytics.merged_beside_in_test"
    monkeypatch.setattr(catalog, "IDS_AT_ONCE", 25)
    monkeypatch.setattr(catalog, "MOST_FILES", 3)
    plans = []
    write = catalog._write_buckets
    catalog.create_layers(spark)
    catalog.store_in_buckets(spark.range(0, 2000).select("id", F.lit("old").alias("value")), name, "id", 100)
    monkeypatch.setattr(catalog, "_write_buckets", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, path))
    value = {i: "old" for i in range(2000)}
    for turn, moves in enumerate([False, False, True]):
        plans.clear()
        touched = spark.range(turn, 2050, 10)
        catalog.merge_buckets(touched.where("id % 20 < 10").select("id", F.lit(f"new {turn}").alias("value")), touched, name, "id", list(range(21)))
        value = {i: v for i, v in value.items() if i % 10 != turn} | {i: f"new {turn}" for i in range(turn, 2050, 20)}
        assert [(r.id, r.value, r.bucket) for r in spark.table(name).orderBy("id").collect()] == [(i, value[i], i // 100) for i in sorted(value)]
        readers = [p for p in plans if "merged_beside_in_test" in p]
        assert readers and any("rangepartitioning" in p for p in readers) == moves
        assert moves or len(readers) > 5 and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in readers)


def test_a_merge_joins_no_stored_table_to_replace_it(spark, sf001_dir, monkeypatch):
    """A join would shuffle the whole table once more as soon as the changed ids are many."""
    plans = []
    write = catalog._write_buckets
    warehouse.store_raw(spark, sf001_dir, "products", jobs.SNAPSHOT_NOW)
    monkeypatch.setattr(catalog, "_write_buckets", lambda df, path: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, path))
    warehouse.merge_feed(spark, "products", read_feed(spark, sf001_dir, "products"), "test")
    assert len(plans) == 1 and "Join" not in plans[0]


def test_lines_and_their_orders_are_joined_and_numbered_by_one_shuffle(spark, monkeypatch):
    """Ids may repeat or be missing; an order then counts as often as it is there."""
    steps = []
    monkeypatch.setattr(keys, "materialize", lambda df: steps.append(df) or written(df, "rows"))
    orders = spark.createDataFrame([(5, 1), (3, 1), (9, 2), (9, 2), (4, 7), (None, 1)], "id long, customer_id long").select(
        "*", F.lit(dt.date(2026, 6, 1)).alias("order_date"), F.lit("Shipped").alias("order_status"))
    items = spark.createDataFrame([(10, 5, 1), (11, 3, 1), (12, 9, 2), (13, 3, 2), (14, 4, 1), (15, None, 1), (16, 3, 8), (17, 6, 1)],
                                  "id long, order_id long, product_id long").select(
        "*", F.lit(1).alias("quantity"), F.lit(2).alias("unit_price"), F.lit(0).alias("discounts"))
    customers = spark.createDataFrame([(1, 1, "A"), (2, 2, "B")], "customer_id long, customer_key long, customer_name string")
    products = spark.createDataFrame([(1, 1, "P", 1), (2, 2, "Q", 1)], "product_id long, product_key long, product_name string, cost_price long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = star.numbered_lines(orders, items, customers, products).orderBy("sales_key").collect()
        plan = steps[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [(r.sales_key, r.order_id, r.order_items_id, r.customer_name, r.product_name) for r in got] == [
        (1, 3, 11, "A", "P"), (2, 3, 13, "A", "Q"), (3, 5, 10, "A", "P"), (4, 9, 12, "B", "Q"), (5, 9, 12, "B", "Q")]
    assert "rangepartitioning(order_id" in plan and "hashpartitioning(order_id" not in plan
