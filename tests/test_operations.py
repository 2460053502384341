"""Scheduled work leaves the warehouse as a build from the final tables would."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retailstar import jobs, warehouse

DAY, NOW = jobs.SNAPSHOT_AS_OF, jobs.SNAPSHOT_NOW


def test_restated_sales(spark, sf001_dir):
    before = jobs._star(spark, sf001_dir).fact_sales.toPandas()
    months = {r.month: r for r in jobs.restate_monthly_sales(spark, sf001_dir).collect()}
    after = warehouse.read(spark, "analytics.fact_sales").toPandas()
    for fact, lines, net in ((before, "lines_before", "net_before"), (after, "lines_after", "net_after")):
        month = fact.order_date.map(lambda d: d.replace(day=1) if d is not None and d == d else None)
        for m, row in months.items():
            mine = fact[month.isna() if m is None else month == m]
            assert row[lines] == len(mine) and (row[net] or 0) == mine.net_amount.dropna().sum()
        assert len(fact) == sum(r[lines] for r in months.values())
    assert all(r.net_change == (r.net_after or 0) - (r.net_before or 0) for r in months.values())
    assert spark.table("reports.mom_growth_view").agg(F.sum("total_amount")).first()[0] == after.net_amount.dropna().sum()
