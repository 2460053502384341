"""Change feeds: applying, netting and capturing, checked against a
change-at-a-time Python fold, on the regular data and on the odd copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.operators.changes import apply_changes, capture_changes, net_changes
from retailstar.schemas import RAW_TABLES
from retailstar.sources.feeds import read_feed
from tests.brute import apply_feed, net_feed
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

TABLES = ["category", "customers", "products", "orders", "order_items"]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", TABLES)
def test_apply_changes_matches_sequential_fold(spark, scale, table):
    src = data_dir(scale)
    base = jobs._load(spark, src, table, jobs.SNAPSHOT_NOW)
    feed = read_feed(spark, src, table)
    final, _ = apply_changes(base, feed, table)
    cols = RAW_TABLES[table].column_names
    expected = apply_feed(table, _dicts(base), _dicts(feed))
    assert_same_rows(rows_of_spark(final, cols), [tuple(r[c] for c in cols) for r in expected.values()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_changes_is_idempotent_under_replay(spark, scale):
    src = data_dir(scale)
    base = jobs._load(spark, src, "orders", jobs.SNAPSHOT_NOW)
    feed = read_feed(spark, src, "orders")
    once, _ = apply_changes(base, feed, "orders")
    replayed, _ = apply_changes(base, feed.unionByName(feed).orderBy(F.rand(7)), "orders")
    assert_same_rows(rows_of_spark(replayed), rows_of_spark(once))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_net_changes_matches_fold(spark, scale):
    feed = read_feed(spark, data_dir(scale), "order_items")
    got = net_changes(feed, "order_items")
    cols = RAW_TABLES["order_items"].column_names + ["stream_action", "is_update", "change_seq"]
    assert_same_rows(rows_of_spark(got, cols), net_feed("order_items", _dicts(feed)))


def test_captured_changes_turn_before_into_after(spark, sf01_dir):
    before = jobs._load(spark, sf01_dir, "products", jobs.SNAPSHOT_NOW)
    after = jobs.apply_product_changes(spark, sf01_dir)
    captured = capture_changes(before, after, "products")
    feed = captured.withColumn("change_seq", F.lit(1).cast("bigint"))
    rebuilt, _ = apply_changes(before, feed, "products")
    assert_same_rows(rows_of_spark(rebuilt), rows_of_spark(after))
    unchanged = capture_changes(after, after, "products")
    assert unchanged.count() == 0
