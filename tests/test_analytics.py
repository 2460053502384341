"""Analytics, payment, review and quality reports against reference SQL."""

from __future__ import annotations

import pytest

from retailstar import jobs
from retailstar.plans import analytics_sql as sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("order_summary", sql.ORDER_SUMMARY_SQL),
    ("daily_sales_summary", sql.DAILY_SALES_SUMMARY_SQL),
    ("weekday_sales_profile", sql.WEEKDAY_SALES_PROFILE_SQL),
    ("order_size_mix", sql.ORDER_SIZE_MIX_SQL),
    ("return_cancellation_rate", sql.RETURN_CANCELLATION_RATE_SQL),
    ("yoy_monthly_growth", sql.YOY_MONTHLY_GROWTH_SQL),
    ("customer_lifetime_value", sql.CUSTOMER_LIFETIME_VALUE_SQL),
    ("customer_360", sql.CUSTOMER_360_SQL),
    ("cohort_retention", sql.COHORT_RETENTION_SQL),
    ("new_vs_returning_sales", sql.NEW_VS_RETURNING_SALES_SQL),
    ("sales_by_geography", sql.SALES_BY_GEOGRAPHY_SQL),
    ("sales_by_customer_profile", sql.SALES_BY_CUSTOMER_PROFILE_SQL),
    ("category_monthly_sales", sql.CATEGORY_MONTHLY_SALES_SQL),
    ("top_products_by_month", sql.TOP_PRODUCTS_BY_MONTH_SQL),
    ("price_segment_performance", sql.PRICE_SEGMENT_PERFORMANCE_SQL),
    ("loss_making_products", sql.LOSS_MAKING_PRODUCTS_SQL),
    ("stock_cover", sql.STOCK_COVER_SQL),
    ("order_payment_status", sql.ORDER_PAYMENT_STATUS_SQL),
    ("payment_method_mix", sql.PAYMENT_METHOD_MIX_SQL),
    ("product_rating_summary", sql.PRODUCT_RATING_SUMMARY_SQL),
    ("duplicate_key_report", sql.DUPLICATE_KEY_REPORT_SQL),
    ("orphan_reference_report", sql.ORPHAN_REFERENCE_REPORT_SQL),
    ("invalid_value_report", sql.INVALID_VALUE_REPORT_SQL),
    ("table_freshness", sql.TABLE_FRESHNESS_SQL),
]


@pytest.mark.parametrize("name, reference", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, duck01, sf01_dir, name, reference):
    df = getattr(jobs, name)(spark, sf01_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck01, reference, df.columns))
