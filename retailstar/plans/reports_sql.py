"""Reference SQL (DuckDB dialect) for the five published reports, for tests.

Averages and ratios are rounded on whole cents with integer arithmetic.
"""

from __future__ import annotations

from retailstar.plans.star_sql import AS_OF, sql_cents, sql_from_cents as _dec, sql_round_div, with_star


_W8 = "OVER (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)"
_W31 = "OVER (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)"

SALES_FORECAST_REPORT_SQL = with_star(f"""
, daily AS (SELECT order_date, sum(net_amount) AS daily_total FROM fact_sales GROUP BY order_date),
avgs AS (SELECT order_date, daily_total,
  {_dec(sql_round_div(f"sum({sql_cents('daily_total')}) {_W8}", f"count(daily_total) {_W8}"))} AS weekly_avg,
  {_dec(sql_round_div(f"sum({sql_cents('daily_total')}) {_W31}", f"count(daily_total) {_W31}"))} AS monthly_avg
  FROM daily)
SELECT order_date, CAST(daily_total AS DECIMAL(28,2)) AS daily_total, weekly_avg, monthly_avg,
  CASE WHEN dayofweek(order_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  CAST(monthly_avg * 1.05 AS DECIMAL(32,4)) AS optimistic_forecast,
  CAST(monthly_avg * 0.95 AS DECIMAL(32,4)) AS conservative_forecast
FROM avgs""")

CHURNED_CUSTOMERS_REPORT_SQL = with_star(f"""
, g AS (SELECT f.customer_name, c.customer_segment, c.age_group, sum(f.net_amount) AS total_spent,
  count(DISTINCT f.order_id) AS total_orders, max(f.order_date) AS last_date
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3)
SELECT customer_name, customer_segment, age_group, CAST(total_spent AS DECIMAL(28,2)) AS total_spent, total_orders,
  {_dec(sql_round_div(sql_cents('total_spent'), 'total_orders'))} AS aov,
  CAST({AS_OF} - last_date AS INTEGER) AS days_since_last_order,
  CASE WHEN {AS_OF} - last_date > 90 THEN 'Yes' ELSE 'No' END AS is_churned
FROM g""")

_CORR = "round(CASE WHEN isnan(corr({y}, {x})) THEN NULL ELSE corr({y}, {x}) END, 2) + 0.0"

PRODUCT_DEMAND_REPORT_SQL = with_star(f"""
SELECT f.product_name, p.price_segment, p.margin_category, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS unit_sold,
  {_CORR.format(y='CAST(f.quantity AS DOUBLE)', x='CAST(dayofmonth(f.order_date) AS DOUBLE)')} AS daily_seasonality,
  {_CORR.format(y='CAST(f.quantity AS DOUBLE)', x='CAST(month(f.order_date) AS DOUBLE)')} AS monthly_seasonality
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1, 2, 3""")

DISCOUNT_IMPACT_REPORT_SQL = with_star("""
SELECT product_name, discounts_flag, CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS unit_sold
FROM fact_sales GROUP BY 1, 2""")

MOM_GROWTH_REPORT_SQL = with_star(f"""
, m AS (SELECT date_trunc('month', order_date)::DATE AS start_month, sum(net_amount) AS total_amount
  FROM fact_sales GROUP BY 1),
p AS (SELECT start_month, total_amount, lag(total_amount) OVER (ORDER BY start_month ASC NULLS LAST) AS prev_total FROM m),
g AS (SELECT *, total_amount - prev_total AS sales_change,
  {_dec(sql_round_div(f"{sql_cents('total_amount - prev_total')} * 10000", sql_cents('prev_total')))} AS mom_growth FROM p)
SELECT CASE WHEN start_month IS NULL THEN NULL ELSE strftime(start_month, '%b-%Y') END AS month,
  CAST(total_amount AS DECIMAL(28,2)) AS total_amount, CAST(prev_total AS DECIMAL(28,2)) AS prev_total,
  CAST(sales_change AS DECIMAL(29,2)) AS sales_change, mom_growth,
  CASE WHEN mom_growth > 0 THEN 'Growth' WHEN mom_growth < 0 THEN 'Decline' ELSE 'No Change' END AS growth_trend
FROM g""")
