"""Reports without reference SQL, checked against plain-Python versions and
their error bounds."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.plans import analytics


@pytest.fixture(scope="module")
def fact(spark, sf01_dir):
    return jobs._star(spark, sf01_dir).fact_sales


def test_rfm_quintiles(spark, fact):
    got = analytics.rfm_scores(fact, jobs.SNAPSHOT_AS_OF).toPandas().set_index("customer_key")
    n = len(got)
    sizes = [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]

    def scores(order):
        out, pos = {}, 0
        for g, size in enumerate(sizes, start=1):
            for key in order[pos:pos + size]:
                out[key] = g
            pos += size
        return out

    df = got.reset_index()
    rec = df.assign(nul=df.recency_days.isna()).sort_values(["nul", "recency_days", "customer_key"],
                                                            ascending=[False, False, True])
    assert (got.loc[list(scores(list(rec.customer_key)).keys()), "r_score"].values ==
            list(scores(list(rec.customer_key)).values())).all()
    freq = df.sort_values(["frequency", "customer_key"])
    assert (got.loc[list(freq.customer_key), "f_score"].values == list(scores(list(freq.customer_key)).values())).all()
    mon = df.assign(nul=df.monetary.isna(), m=df.monetary.astype(float)).sort_values(
        ["nul", "m", "customer_key"], ascending=[False, True, True])
    assert (got.loc[list(mon.customer_key), "m_score"].values == list(scores(list(mon.customer_key)).values())).all()
    assert all(s == f"{r}{f}{m}" for s, r, f, m in zip(got.rfm_segment, got.r_score, got.f_score, got.m_score))


def test_repeated_reviews_and_shared_contacts(spark, sf01_dir):
    reviews = jobs._load(spark, sf01_dir, "reviews", jobs.SNAPSHOT_NOW).toPandas()
    got = jobs.repeated_reviews(spark, sf01_dir).toPandas()
    groups = {}
    for r in reviews.itertuples():
        text = r.review_text.strip().lower() if isinstance(r.review_text, str) else None
        if pd.isna(r.customer_id) or pd.isna(r.product_id) or not text:
            continue
        groups.setdefault((r.customer_id, r.product_id, text), []).append(r.id)
    want = sorted(sorted(v) for v in groups.values() if len(v) > 1)
    assert sorted(list(x) for x in got.review_ids) == want
    customers = jobs._load(spark, sf01_dir, "customers", jobs.SNAPSHOT_NOW).toPandas()
    contacts = {}
    for r in customers.itertuples():
        if isinstance(r.email, str) and r.email.strip():
            contacts.setdefault(("email", r.email.strip().lower()), set()).add(r.id)
        if isinstance(r.phone, str) and re.sub(r"[^0-9]", "", r.phone):
            contacts.setdefault(("phone", re.sub(r"[^0-9]", "", r.phone)), set()).add(r.id)
    want = {k: sorted(v) for k, v in contacts.items() if len(v) > 1}
    got = {(r.contact_type, r.contact): list(r.customer_ids) for r in jobs.shared_contact_customers(spark, sf01_dir).toPandas().itertuples()}
    assert got == want


def test_approximate_reports_within_bounds(spark, fact):
    exact = (fact.where(F.col("order_date").isNotNull()).groupBy(F.trunc("order_date", "month").alias("month"))
             .agg(F.count_distinct("customer_key").alias("n"), F.count(F.lit(1)).alias("lines")).toPandas()
             .set_index("month"))
    est = analytics.approx_monthly_active_customers(fact).toPandas().set_index("month").reindex(exact.index)
    assert (abs(est.active_customers_estimate - exact.n) <= 0.05 * exact.n).all()
    assert (est.lines == exact.lines).all()
    orders = (fact.where(F.col("order_date").isNotNull()).groupBy("order_id")
              .agg(F.min(F.trunc("order_date", "month")).alias("month"), F.sum("net_amount").alias("v"))
              .where(F.col("v").isNotNull()).toPandas())
    q = analytics.approx_order_value_quantiles(fact).toPandas().set_index("month")
    for month, grp in orders.groupby("month"):
        vals = sorted(grp.v)
        n = len(vals)
        assert q.loc[month, "orders"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q.loc[month, col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, fact):
    pos = fact.where(F.col("quantity") > 0).groupBy("product_id").agg(F.sum("quantity").alias("u")).toPandas()
    total = pos.u.sum()
    got = analytics.heavy_hitter_products(fact).toPandas().set_index("product_id")
    must = set(pos[pos.u >= 0.01 * total].product_id)
    may = set(pos[pos.u >= 0.009 * total].product_id)
    assert must <= set(got.index) <= may
    units = pos.set_index("product_id").u
    assert (abs(got.units_estimate - units.loc[got.index]) <= 0.001 * total).all()


def test_unmatched_lines_reasons(spark, sf01_dir):
    items = jobs.apply_order_item_changes(spark, sf01_dir).toPandas()
    orders = jobs.apply_order_changes(spark, sf01_dir).toPandas().set_index("id")
    customers = set(jobs.apply_customer_changes(spark, sf01_dir).toPandas().id)
    products = jobs.apply_product_changes(spark, sf01_dir).toPandas().set_index("id")
    categories = set(jobs.apply_category_changes(spark, sf01_dir).toPandas().id)
    want = {}
    for r in items.itertuples():
        if pd.isna(r.order_id) or r.order_id not in orders.index:
            want[r.id] = "no_order"
        elif pd.isna(orders.loc[r.order_id, "customer_id"]) or orders.loc[r.order_id, "customer_id"] not in customers:
            want[r.id] = "no_customer"
        elif pd.isna(r.product_id) or r.product_id not in products.index:
            want[r.id] = "no_product"
        elif pd.isna(products.loc[r.product_id, "category_id"]) or products.loc[r.product_id, "category_id"] not in categories:
            want[r.id] = "no_category"
    got = {r.order_items_id: r.reason for r in jobs.unmatched_sales_lines(spark, sf01_dir).toPandas().itertuples()}
    assert got == want


def test_full_build_writes_and_reruns(spark, sf001_dir):
    first = {r[0]: r[1] for r in jobs.run_full_build(spark, sf001_dir).collect()}
    assert len(first) == 15
    assert first["analytics.fact_sales"] == jobs.fact_sales(spark, sf001_dir).count()
    assert first["raw.customers"] == spark.table("raw.customers").count()
    again = {r[0]: r[1] for r in jobs.run_full_build(spark, sf001_dir).collect()}
    assert again == first
