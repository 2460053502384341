"""Column rules on small hand-built rows, including NULLs and edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.functions import rules
from retailstar.functions.stats import safe_corr
from retailstar.functions.text import title_case


def test_title_case(spark):
    # Made-up names covering hyphens, apostrophes, slashes, digits and a no-break space.
    cases = {
        "mary-jane o'neil": "Mary-Jane O'neil",
        "  ANNA  smith ": "  Anna  Smith ",
        "li/wei": "Li/Wei",
        "3d printer": "3d Printer",
        "éLODIE ÅSTRÖM": "Élodie Åström",
        "x ": "X ",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", title_case(F.col("s"))).collect()}
    assert got == cases


def test_customer_name_needs_both_parts(spark):
    df = spark.createDataFrame([(" ann ", "lee "), ("ann", None), (None, "lee")], "f string, l string")
    got = [r[0] for r in df.select(rules.customer_name(F.col("f"), F.col("l"))).collect()]
    # Only the outer spaces of the joined name are trimmed; the inner ones stay.
    assert got == ["Ann  Lee", None, None]


def test_bands_edges_and_nulls(spark):
    df = spark.createDataFrame([(731, 19, 101, Decimal("1000.01"), 10), (730, 20, 100, Decimal("1000.00"), 9),
                                (45, 12, 25, Decimal("100.00"), 1), (None, None, None, None, None)],
                               "d int, a int, s long, p decimal(10,2), q long")
    got = df.select(rules.customer_segment(F.col("d")), rules.age_group(F.col("a")), rules.stock_status(F.col("s")),
                    rules.price_segment(F.col("p")), rules.order_size(F.col("q"))).collect()
    assert [tuple(r) for r in got] == [
        ("Super Loyal", "Teenage", "High Stock", "Luxury", "Bulk Order"),
        ("Loyal", "Young Adult", "Medium", "Premium", "Mid Size"),
        ("Very New", "Unknown", "Out of Stock", "Low Price", "Single Order"),
        ("Very New", "Unknown", "Out of Stock", "Low Price", "Single Order"),
    ]


def test_gender_code_and_weekend(spark):
    df = spark.createDataFrame([(" Male", dt.date(2024, 3, 9)), ("FEMALE ", dt.date(2024, 3, 10)),
                                ("M", dt.date(2024, 3, 11)), (None, None)], "g string, d date")
    got = [tuple(r) for r in df.select(rules.gender_code(F.col("g")), rules.day_type(F.col("d"))).collect()]
    assert got == [("M", "Weekend"), ("F", "Weekend"), (None, "Weekday"), (None, "Weekday")]


def test_margin_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("8.00"), Decimal("7.99")), (Decimal("0.00"), Decimal("1.00")),
                                (Decimal("3.00"), Decimal("1.00"))], "s decimal(10,2), c decimal(10,2)")
    exact = rules.profit_percent_exact(F.col("s"), F.col("c"))
    got = [tuple(r) for r in df.select(F.round(exact, 2), rules.margin_category(exact)).collect()]
    assert got == [(Decimal("0.13"), "Low Margin"), (None, "Low Margin"), (Decimal("66.67"), "High Margin")]


def test_safe_corr_is_null_on_constant_or_single_pair(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.0, 2.0), ("b", 1.0, 1.0), ("c", 1.0, 1.0), ("c", 2.0, 2.0),
                                ("c", None, 5.0)], "g string, x double, y double")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(safe_corr(F.col("y"), F.col("x"))).collect()}
    assert got == {"a": None, "b": None, "c": 1.0}
