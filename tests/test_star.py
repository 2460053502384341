"""The loads, the star schema and the five reports against reference SQL."""

from __future__ import annotations

import pytest

from retailstar import jobs
from retailstar.plans import reports_sql, star_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

LOADS = {
    "category": jobs.load_raw_categories, "customers": jobs.load_raw_customers,
    "products": jobs.load_raw_products, "orders": jobs.load_raw_orders,
    "order_items": jobs.load_raw_order_items, "payments": jobs.load_raw_payments,
    "reviews": jobs.load_raw_reviews,
}


@pytest.mark.parametrize("table", list(LOADS))
def test_load_raw_matches_reference(spark, duck01, sf01_dir, table):
    df = LOADS[table](spark, sf01_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck01, star_sql.LOAD_RAW_SQL[table], df.columns))


@pytest.mark.parametrize("name, job, sql", [
    ("dim_customers", jobs.dim_customers, star_sql.DIM_CUSTOMERS_SQL),
    ("fact_sales", jobs.fact_sales, star_sql.FACT_SALES_SQL),
    ("sales_forecast", jobs.sales_forecast, reports_sql.SALES_FORECAST_REPORT_SQL),
    ("churned_customers", jobs.churned_customers, reports_sql.CHURNED_CUSTOMERS_REPORT_SQL),
    ("discount_impact", jobs.discount_impact, reports_sql.DISCOUNT_IMPACT_REPORT_SQL),
    ("mom_growth", jobs.mom_growth, reports_sql.MOM_GROWTH_REPORT_SQL),
])
def test_star_and_reports_match_reference(spark, duck01, sf01_dir, name, job, sql):
    df = job(spark, sf01_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck01, sql, df.columns))


def test_dim_products_matches_reference(spark, duck01, sf01_dir):
    df = jobs.dim_products(spark, sf01_dir).drop("dim_products_updated")
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck01, star_sql.DIM_PRODUCTS_SQL, df.columns))


def test_product_demand_matches_reference(spark, duck01, sf01_dir):
    df = jobs.product_demand(spark, sf01_dir)
    cols = ["product_name", "price_segment", "margin_category", "total_sales", "unit_sold"]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck01, reports_sql.PRODUCT_DEMAND_REPORT_SQL, cols))
    got = {r[:3]: r[3:] for r in rows_of_spark(df, cols[:3] + ["daily_seasonality", "monthly_seasonality"])}
    ref = {r[:3]: r[3:] for r in rows_of_duck(duck01, reports_sql.PRODUCT_DEMAND_REPORT_SQL,
                                                cols[:3] + ["daily_seasonality", "monthly_seasonality"])}
    assert got.keys() == ref.keys()
    for k in got:
        for a, b in zip(got[k], ref[k]):
            assert (a is None) == (b is None or b != b), (k, a, b)
            if a is not None:
                assert abs(a - b) <= 0.0100001, (k, a, b)


def test_fact_keys_are_dense(spark, sf01_dir):
    fact = jobs.fact_sales(spark, sf01_dir)
    keys = sorted(r[0] for r in fact.select("sales_key").collect())
    assert keys == list(range(1, len(keys) + 1))
