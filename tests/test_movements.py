"""Customer movements, price elasticity and order status times against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from retailstar import jobs
from retailstar.plans import analytics
from retailstar.sources.feeds import read_feed
from tests.brute import valid_image
from tests.conftest import data_dir

FACT = "customer_key long, product_id long, order_date date, quantity long, net_amount decimal(28,2)"


def movements_by_hand(lines):
    """Asks for every customer and month end whether a line lies at most 90 days back."""
    lines = [r for r in lines if r.order_date]
    if not lines:
        return []
    first, last = (f(r.order_date for r in lines).replace(day=1) for f in (min, max))
    rows, month = [], first
    customers = {}
    for r in lines:
        customers.setdefault(r.customer_key, []).append(r)
    while month <= last:
        end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        start = month - dt.timedelta(1)
        n, spend = dict(active_start=0, joined=0, returned=0, churned=0, active_end=0), Decimal(0)
        for mine in customers.values():
            at_start, at_end = (any(0 <= (day - r.order_date).days <= 90 for r in mine) for day in (start, end))
            earlier = [r for r in mine if r.order_date < month]
            n["active_start"] += at_start
            n["active_end"] += at_end
            n["joined"] += at_end and not earlier
            n["returned"] += at_end and not at_start and bool(earlier)
            if at_start and not at_end:
                n["churned"] += 1
                spend += sum(r.net_amount or 0 for r in earlier)
        rows.append((month, *n.values(), spend))
        month = end + dt.timedelta(1)
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customer_base_movements(spark, scale):
    fact = jobs._star(spark, data_dir(scale)).fact_sales
    expected = movements_by_hand(fact.select("customer_key", "order_date", "net_amount").collect())
    assert sorted(map(tuple, analytics.customer_base_movements(fact).collect())) == expected


def test_movements_at_the_limits(spark):
    """Lines exactly 90 and 91 days before a month's end, a return in the month of churn, a silent year."""
    d = dt.date
    rows = [(1, 1, d(2024, 1, 1), 1, Decimal(5)), (1, 1, d(2024, 4, 20), 1, Decimal(7)), (2, 1, d(2024, 1, 31), 1, None),
            (3, 1, d(2024, 1, 30), 1, Decimal(2)), (3, 1, d(2025, 6, 1), 1, Decimal(3)), (4, 1, None, 1, Decimal(9)),
            (5, 1, d(2024, 2, 29), 1, Decimal(4)), (5, 1, d(2024, 2, 29), 1, Decimal(4)), (6, 1, d(2024, 3, 2), 1, Decimal(1))]
    fact = spark.createDataFrame(rows, FACT)
    expected = movements_by_hand(fact.collect())
    assert len(expected) == 18 and sorted(map(tuple, analytics.customer_base_movements(fact).collect())) == expected
    assert analytics.customer_base_movements(fact.limit(0)).count() == 0


def test_price_elasticity(spark, sf01_dir):
    fact = jobs._star(spark, sf01_dir).fact_sales
    weeks = {}
    for r in fact.select("product_id", "order_date", "quantity", "net_amount").collect():
        if r.order_date and r.net_amount is not None and (r.quantity or 0) > 0:
            entry = weeks.setdefault(r.product_id, {}).setdefault(r.order_date - dt.timedelta(r.order_date.weekday()), [0, Decimal(0)])
            entry[0] += r.quantity
            entry[1] += r.net_amount
    expected = {}
    for product, by_week in weeks.items():
        points = [(float(round(net / units + Decimal("1e-12"), 2)), units) for units, net in by_week.values()]
        points = [p for p in points if p[0] > 0]
        if len(points) < 3 or len({p for p, _ in points}) < 2:
            continue
        x, y = np.log(np.array(points, float)).T
        (slope, _), residuals, *_ = np.polyfit(x, y, 1, full=True)
        left = ((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum()
        expected[product] = (len(points), slope, (left / (len(points) - 2) / ((x - x.mean()) ** 2).sum()) ** 0.5)
    found = {r.product_id: r for r in analytics.price_elasticity(fact).collect()}
    assert expected and found.keys() == expected.keys()
    for product, (n, slope, error) in expected.items():
        assert found[product].weeks == n
        assert (found[product].elasticity, found[product].std_error) == pytest.approx((slope, error), abs=0.00501)


def test_elasticity_of_an_exact_power_law(spark):
    """Units fall as the square of the price rises; a product with one price has no slope."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(7 * i) for i in range(4)]
    rows = [(1, 1, day, 3600 // p ** 2, Decimal(3600 // p)) for day, p in zip(days, (1, 2, 3, 6))]
    rows += [(1, 2, day, 2, Decimal(10)) for day in days] + [(1, 3, day, 5, Decimal(p)) for day, p in zip(days, (10, 15, 20, 25))]
    found = sorted(map(tuple, analytics.price_elasticity(spark.createDataFrame(rows, FACT)).collect()))
    assert found == [(1, 4, -2.0, 0.0), (3, 4, 0.0, 0.0)] and str(found[1][2]) == "0.0"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_status_times(spark, scale):
    src = data_dir(scale)
    clean = lambda s: None if s is None else s.strip(" ").lower()
    state = {r.id: (clean(r.order_status), None) for r in jobs._load(spark, src, "orders", jobs.SNAPSHOT_NOW).collect()}
    changes = {}
    for r in read_feed(spark, src, "orders").collect():
        changes.setdefault((r.change_seq, r.id), {})[r.stream_action] = r.asDict()
    moves = {}
    for (_, i), halves in sorted(changes.items(), key=lambda c: c[0]):
        update, new = any(r["is_update"] for r in halves.values()) or len(halves) == 2, halves.get("INSERT")
        if not all(valid_image("orders", r) for r in halves.values()):
            continue
        if new is None:
            if not update:
                state.pop(i, None)
            continue
        status, at = clean(new["order_status"]), new["updated_at"]
        if i not in state:
            state[i] = (status, at)
        elif update and state[i][0] != status:
            before, since = state[i]
            hours = None if since is None or at is None else (at - since).total_seconds() / 3600
            moves.setdefault((before, status), []).append((i, hours))
            state[i] = (status, at)
    expected = {}
    for pair, found in moves.items():
        hours = [h for _, h in found if h is not None]
        expected[pair] = (len(found), len({i for i, _ in found}), len(hours), mean(hours) if hours else None, median(hours) if hours else None)
    found = {(r.from_status, r.to_status): tuple(r)[2:] for r in jobs.order_status_times(spark, src).collect()}
    assert expected and found.keys() == expected.keys()
    for pair, values in expected.items():
        assert found[pair] == pytest.approx(values)
