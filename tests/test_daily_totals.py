"""Live daily totals against totals computed once from the final tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from retailstar import catalog, jobs
from retailstar.scratch import written
from retailstar.sources.feeds import read_feed
from retailstar.streaming import daily_totals
from tests.brute import apply_feed


def final_totals(spark, src):
    """Changes applied one at a time, then every final line added to its order's date."""
    final = {}
    for table in ("orders", "order_items"):
        base = [r.asDict() for r in jobs._load(spark, src, table, jobs.SNAPSHOT_NOW).collect()]
        final[table] = apply_feed(table, base, [r.asDict() for r in read_feed(spark, src, table).collect()])
    totals = {}
    for item in final["order_items"].values():
        if item["order_id"] in final["orders"]:
            day = totals.setdefault(final["orders"][item["order_id"]]["order_date"], [0, None, None])
            parts = [item[c] for c in ("quantity", "unit_price", "discounts")]
            day[0] += 1
            if parts[0] is not None:
                day[1] = (day[1] or 0) + parts[0]
            if None not in parts:
                day[2] = (day[2] or Decimal(0)) + parts[0] * parts[1] - parts[2]
    return {day: tuple(t) for day, t in totals.items()}


def found(spark):
    return {r.order_date: tuple(r)[1:] for r in daily_totals.daily_sales(spark).collect()}


def test_live_daily_sales_of_a_delivery(spark, sf01_dir):
    assert {r.order_date: tuple(r)[1:] for r in jobs.live_daily_sales(spark, sf01_dir).collect()} == final_totals(spark, sf01_dir)
