"""Product history and unapplied changes against changes applied one at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.plans.history import VERSIONED
from retailstar.schemas import FEED_NAMES
from retailstar.sources.feeds import read_feed
from tests.brute import apply_feed, valid_image
from tests.conftest import data_dir


def dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_in_force_are_the_table_at_that_time(spark, scale):
    src = data_dir(scale)
    versions = dicts(jobs.product_history(spark, src))
    assert spark.table("analytics.product_history").count() == len(versions)
    base, feed = dicts(jobs._load(spark, src, "products", jobs.SNAPSHOT_NOW)), dicts(read_feed(spark, src, "products"))
    times = sorted({r["change_seq"] for r in feed})
    for at in [-1, *times[::max(1, len(times) // 25)], times[-1]]:
        final = apply_feed("products", base, [r for r in feed if r["change_seq"] <= at])
        in_force = {v["product_id"]: [v[c] for c in VERSIONED] for v in versions
                    if (v["valid_from"] is None or v["valid_from"] <= at) and (v["valid_to"] is None or v["valid_to"] > at)}
        assert in_force == {i: [r[c] for c in VERSIONED] for i, r in final.items()}
    by_product = {}
    for v in sorted(versions, key=lambda v: (v["product_id"], v["version"])):
        by_product.setdefault(v["product_id"], []).append(v)
    for mine in by_product.values():
        assert [v["version"] for v in mine] == list(range(1, len(mine) + 1))
        for a, b in zip(mine, mine[1:]):
            assert a["valid_to"] <= b["valid_from"]
            assert a["valid_to"] < b["valid_from"] or [a[c] for c in VERSIONED] != [b[c] for c in VERSIONED]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unapplied_changes(spark, scale):
    src = data_dir(scale)
    expected = set()
    for table, name in FEED_NAMES.items():
        present = {r["id"] for r in dicts(jobs._load(spark, src, table, jobs.SNAPSHOT_NOW))}
        changes = {}
        for r in dicts(read_feed(spark, src, table)):
            changes.setdefault((r["change_seq"], r["id"]), {})[r["stream_action"]] = r
        for (seq, i), halves in sorted(changes.items(), key=lambda c: c[0]):
            update = any(r["is_update"] for r in halves.values())
            reason = None
            if not all(valid_image(table, r) for r in halves.values()):
                reason = "invalid_image"
            elif "INSERT" in halves and not update and i in present:
                reason = "id_exists"
            elif "INSERT" not in halves and not update and i not in present:
                reason = "id_missing"
            elif "INSERT" in halves:
                present.add(i)
            elif not update:
                present.discard(i)
            if reason:
                expected.add((name, i, seq, reason))
    found = jobs.rejected_feed_changes(spark, src).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    kept = {(FEED_NAMES[t], r.id, r.change_seq) for t in FEED_NAMES for r in spark.table(f"raw.{t}_unapplied").collect()}
    assert kept == {e[:3] for e in expected}
