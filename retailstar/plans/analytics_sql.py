"""Reference SQL (DuckDB dialect) for the analytics and quality reports, for
tests. Ratios that Spark rounds are rounded here on whole cents."""

from __future__ import annotations

from retailstar.plans.star_sql import AS_OF, LOADED_TABLES_CTES, sql_cents, sql_from_cents, sql_round_div, with_star

_MONTH = "date_trunc('month', order_date)::DATE"


def _money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(28,2))"


def _with_loaded(body: str) -> str:
    return f"WITH {LOADED_TABLES_CTES}\n{body}"


ORDER_SUMMARY_SQL = with_star(f"""
SELECT order_id, min(customer_key) AS customer_key, min(order_date) AS order_date, min(order_status) AS order_status,
  count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS distinct_products,
  {_money('sum(gross_amount)')} AS gross_amount, {_money('sum(discounts)')} AS discount_amount,
  {_money('sum(net_amount)')} AS net_amount, {_money('sum(cost_amount)')} AS cost_amount,
  {_money('sum(net_profit_amount)')} AS net_profit_amount
FROM fact_sales GROUP BY order_id""")

DAILY_SALES_SUMMARY_SQL = with_star(f"""
SELECT order_date, count(DISTINCT order_id) AS orders, count(*) AS lines,
  count(*) FILTER (WHERE discounts_flag = 'Discounted') AS discounted_lines, CAST(sum(quantity) AS BIGINT) AS units,
  {_money('sum(gross_amount)')} AS gross_amount, {_money('sum(discounts)')} AS discount_amount,
  {_money('sum(net_amount)')} AS net_amount, {_money('sum(net_profit_amount)')} AS net_profit_amount
FROM fact_sales GROUP BY order_date""")

WEEKDAY_SALES_PROFILE_SQL = with_star(f"""
, g AS (SELECT isodow(order_date) AS day_of_week, min(dayname(order_date)) AS day_name,
  count(DISTINCT order_date) AS days, count(*) AS lines, sum(net_amount) AS net_total
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT CAST(day_of_week AS INTEGER) AS day_of_week, day_name, days, lines, {_money('net_total')} AS net_total,
  {sql_from_cents(sql_round_div(sql_cents('net_total'), 'days'))} AS avg_daily_net FROM g""")

ORDER_SIZE_MIX_SQL = with_star(f"""
SELECT {_MONTH} AS month, order_size, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  {_money('sum(net_amount)')} AS net_total
FROM fact_sales GROUP BY 1, 2""")

RETURN_CANCELLATION_RATE_SQL = _with_loaded(f"""
SELECT {_MONTH} AS month, count(*) AS orders,
  count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'returned') AS returned,
  count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'cancelled') / count(*) AS cancel_rate,
  count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'returned') / count(*) AS return_rate
FROM raw_orders GROUP BY 1""")

YOY_MONTHLY_GROWTH_SQL = with_star(f"""
, m AS (SELECT {_MONTH} AS month, sum(net_amount) AS net_total FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT a.month, {_money('a.net_total')} AS net_total, {_money('b.net_total')} AS prev_year_total,
  {sql_from_cents(sql_round_div(f"{sql_cents('a.net_total - b.net_total')} * 10000", sql_cents('b.net_total')))} AS yoy_growth
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 1 YEAR""")

CUSTOMER_LIFETIME_VALUE_SQL = with_star(f"""
, g AS (SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  sum(net_amount) AS net_total, sum(net_profit_amount) AS profit_total FROM fact_sales GROUP BY 1)
SELECT c.customer_id, g.customer_key, c.customer_name, first_order_date, last_order_date, orders, lines, units,
  {_money('net_total')} AS net_total, {_money('profit_total')} AS profit_total,
  {sql_from_cents(sql_round_div(sql_cents('net_total'), 'orders'))} AS aov
FROM g JOIN dim_customers c ON c.customer_key = g.customer_key""")

CUSTOMER_360_SQL = with_star(f"""
, s AS (SELECT customer_key, count(DISTINCT order_id) AS orders, sum(net_amount) AS net_total,
  max(order_date) AS last_order_date FROM fact_sales GROUP BY 1),
fp AS (SELECT o.customer_id, count(*) AS failed_payments FROM raw_payments p JOIN raw_orders o ON p.order_id = o.id
  WHERE lower(trim(p.payment_status, ' ')) = 'failed' GROUP BY 1),
rv AS (SELECT customer_id, count(*) AS reviews, avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
  FROM raw_reviews GROUP BY 1)
SELECT c.customer_id, c.customer_name, c.email, c.city, c.country, c.customer_segment, c.age_group,
  coalesce(s.orders, 0) AS orders, {_money('coalesce(s.net_total, 0)')} AS net_total, s.last_order_date,
  coalesce(fp.failed_payments, 0) AS failed_payments, coalesce(rv.reviews, 0) AS reviews, rv.avg_rating
FROM dim_customers c LEFT JOIN s ON s.customer_key = c.customer_key
LEFT JOIN fp ON fp.customer_id = c.customer_id LEFT JOIN rv ON rv.customer_id = c.customer_id""")

_FIRST = f"first AS (SELECT customer_key, date_trunc('month', min(order_date))::DATE AS first_month FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)"

COHORT_RETENTION_SQL = with_star(f"""
, {_FIRST},
act AS (SELECT DISTINCT customer_key, {_MONTH} AS month FROM fact_sales WHERE order_date IS NOT NULL),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM first GROUP BY 1),
c AS (SELECT f.first_month AS cohort_month,
  CAST(date_diff('month', f.first_month, a.month) AS INTEGER) AS months_since, count(*) AS active_customers
  FROM act a JOIN first f USING (customer_key) GROUP BY 1, 2)
SELECT c.cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention
FROM c JOIN sizes s ON s.first_month = c.cohort_month""")

NEW_VS_RETURNING_SALES_SQL = with_star(f"""
, {_FIRST}
SELECT {_MONTH} AS month, CASE WHEN {_MONTH} = first_month THEN 'new' ELSE 'returning' END AS customer_type,
  count(DISTINCT customer_key) AS customers, count(DISTINCT order_id) AS orders, {_money('sum(net_amount)')} AS net_total
FROM fact_sales JOIN first USING (customer_key) WHERE order_date IS NOT NULL GROUP BY 1, 2""")

SALES_BY_GEOGRAPHY_SQL = with_star(f"""
SELECT c.country, c.city, count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_id) AS orders,
  {_money('sum(f.net_amount)')} AS net_total, {_money('sum(f.net_profit_amount)')} AS profit_total
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2""")

SALES_BY_CUSTOMER_PROFILE_SQL = with_star(f"""
, g AS (SELECT c.customer_segment, c.age_group, c.gender, count(DISTINCT f.customer_key) AS customers,
  count(DISTINCT f.order_id) AS orders, sum(f.net_amount) AS net_total
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3)
SELECT customer_segment, age_group, gender, customers, orders, {_money('net_total')} AS net_total,
  {sql_from_cents(sql_round_div(sql_cents('net_total'), 'orders'))} AS aov FROM g""")

CATEGORY_MONTHLY_SALES_SQL = with_star(f"""
, g AS (SELECT p.category_id, max(p.category_name) AS category_name, {_MONTH} AS month, count(*) AS lines,
  CAST(sum(f.quantity) AS BIGINT) AS units, sum(f.net_amount) AS net_total, sum(f.net_profit_amount) AS profit_total
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category_id, 3)
SELECT category_id, category_name, month, lines, units, {_money('net_total')} AS net_total,
  {_money('profit_total')} AS profit_total,
  {sql_from_cents(sql_round_div(f"{sql_cents('profit_total')} * 10000", sql_cents('net_total')))} AS margin_percent FROM g""")

TOP_PRODUCTS_BY_MONTH_SQL = with_star(f"""
, g AS (SELECT {_MONTH} AS month, product_id, max(product_name) AS product_name, sum(net_amount) AS net_total,
  CAST(sum(quantity) AS BIGINT) AS units FROM fact_sales
  WHERE order_date IS NOT NULL AND net_amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY net_total DESC) AS sales_rank FROM g)
SELECT month, product_id, product_name, {_money('net_total')} AS net_total, units, CAST(sales_rank AS INTEGER) AS sales_rank
FROM r WHERE sales_rank <= 10""")

PRICE_SEGMENT_PERFORMANCE_SQL = with_star(f"""
SELECT p.price_segment, p.margin_category, count(DISTINCT f.product_id) AS products, count(*) AS lines,
  CAST(sum(f.quantity) AS BIGINT) AS units, {_money('sum(f.net_amount)')} AS net_total,
  {_money('sum(f.net_profit_amount)')} AS profit_total,
  count(*) FILTER (WHERE f.discounts_flag = 'Discounted') / count(*) AS discounted_share
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2""")

LOSS_MAKING_PRODUCTS_SQL = with_star(f"""
SELECT product_id, max(product_name) AS product_name, count(*) FILTER (WHERE net_profit_amount < 0) AS loss_lines,
  {_money('sum(net_profit_amount) FILTER (WHERE net_profit_amount < 0)')} AS loss_total, count(*) AS lines,
  count(*) FILTER (WHERE net_profit_amount < 0) / count(*) AS loss_share
FROM fact_sales GROUP BY product_id HAVING count(*) FILTER (WHERE net_profit_amount < 0) > 0""")

STOCK_COVER_SQL = with_star(f"""
, r AS (SELECT product_id, sum(quantity) AS u FROM fact_sales
  WHERE order_date BETWEEN {AS_OF} - 29 AND {AS_OF} GROUP BY 1)
SELECT p.product_id, p.stock_quantity, p.stock_status, CAST(coalesce(r.u, 0) AS BIGINT) AS units_30d,
  coalesce(r.u, 0) / 30.0 AS daily_rate,
  CASE WHEN coalesce(r.u, 0) > 0 AND p.stock_quantity IS NOT NULL THEN p.stock_quantity / (r.u / 30.0) END AS days_of_cover
FROM dim_products p LEFT JOIN r ON r.product_id = p.product_id""")

ORDER_PAYMENT_STATUS_SQL = _with_loaded("""
, p AS (SELECT order_id, count(*) AS payments,
  count(*) FILTER (WHERE lower(trim(payment_status, ' ')) = 'failed') AS failed_attempts,
  arg_max_null(lower(trim(payment_status, ' ')), (coalesce(payment_date, DATE '0001-01-01'), payment_date IS NOT NULL, id)) AS last_status,
  bool_or(lower(trim(payment_status, ' ')) = 'completed') AS is_paid,
  min(payment_date) FILTER (WHERE lower(trim(payment_status, ' ')) = 'completed') AS first_paid_date
  FROM raw_payments GROUP BY 1)
SELECT o.id AS order_id, coalesce(p.payments, 0) AS payments, coalesce(p.failed_attempts, 0) AS failed_attempts,
  p.last_status, coalesce(p.is_paid, false) AS is_paid, p.first_paid_date,
  CAST(p.first_paid_date - o.order_date AS INTEGER) AS days_to_pay, p.first_paid_date < o.order_date AS paid_before_order
FROM raw_orders o LEFT JOIN p ON p.order_id = o.id""")

PAYMENT_METHOD_MIX_SQL = _with_loaded("""
SELECT date_trunc('month', payment_date)::DATE AS month,
  regexp_replace(lower(trim(payment_method, ' ')), '[ -]+', '_', 'g') AS method, count(*) AS attempts,
  count(*) FILTER (WHERE lower(trim(payment_status, ' ')) = 'completed') AS completed,
  count(*) FILTER (WHERE lower(trim(payment_status, ' ')) = 'failed') AS failed,
  count(*) FILTER (WHERE lower(trim(payment_status, ' ')) = 'failed') / count(*) AS failure_rate
FROM raw_payments GROUP BY 1, 2""")

PRODUCT_RATING_SUMMARY_SQL = with_star("""
, v AS (SELECT DISTINCT customer_id, product_id, rating, review_text, review_date FROM raw_reviews
  WHERE rating BETWEEN 1 AND 5),
g AS (SELECT product_id, count(*) AS reviews, avg(rating) AS avg_rating,
  avg(CASE WHEN rating = 5 THEN 1.0 ELSE 0.0 END) AS five_star_share,
  avg(CASE WHEN rating = 1 THEN 1.0 ELSE 0.0 END) AS one_star_share FROM v GROUP BY 1)
SELECT g.product_id, p.product_name, reviews, avg_rating, five_star_share, one_star_share
FROM g LEFT JOIN dim_products p ON p.product_id = g.product_id""")

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, sum(n) AS row_count,
  count(*) AS distinct_rows FROM (SELECT *, count(*) AS n FROM {src} GROUP BY ALL) WHERE {col} IS NOT NULL
  GROUP BY 3 HAVING sum(n) > 1"""
    for src, cols in [("shop_categories", ["id"]), ("shop_customers", ["id", "email", "phone"]),
                      ("shop_products", ["id"]), ("shop_orders", ["id"]), ("shop_order_items", ["id"]),
                      ("shop_payments", ["id"]), ("shop_reviews", ["id"])] for col in cols)

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{fk}' AS child_column, {fk} AS missing_value, count(*) AS row_count
  FROM {child} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL) GROUP BY {fk}"""
    for child, fk, parent in [("shop_products", "category_id", "shop_categories"),
                              ("shop_orders", "customer_id", "shop_customers"),
                              ("shop_order_items", "order_id", "shop_orders"),
                              ("shop_order_items", "product_id", "shop_products"),
                              ("shop_payments", "order_id", "shop_orders"),
                              ("shop_reviews", "customer_id", "shop_customers"),
                              ("shop_reviews", "product_id", "shop_products")])

_RULES = [("shop_categories", "id", "not_null", "id IS NULL"),
          ("shop_categories", "category_name", "too_long", "length(category_name) > 100"),
          ("shop_customers", "id", "not_null", "id IS NULL"),
          ("shop_customers", "first_name", "not_null", "first_name IS NULL")]
_RULES += [("shop_customers", c, "too_long", f"length({c}) > {n}") for c, n in
           [("first_name", 100), ("last_name", 100), ("email", 100), ("city", 50), ("country", 50)]]
_RULES += [(t, "id", "not_null", "id IS NULL") for t in
           ["shop_products", "shop_orders", "shop_order_items", "shop_payments", "shop_reviews"]]
_RULES += [("shop_products", "product_name", "too_long", "length(product_name) > 100"),
           ("shop_orders", "order_status", "too_long", "length(order_status) > 100"),
           ("shop_payments", "payment_method", "too_long", "length(payment_method) > 100"),
           ("shop_payments", "payment_status", "too_long", "length(payment_status) > 100"),
           ("shop_reviews", "review_text", "too_long", "length(review_text) > 500")]
_RULES += [(t, c, "out_of_range", f"{c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL(10,2)) IS NULL") for t, c in
           [("shop_products", "sale_price"), ("shop_products", "cost_price"),
            ("shop_order_items", "unit_price"), ("shop_order_items", "discounts")]]

INVALID_VALUE_REPORT_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, id, '{c}' AS column_name, '{r}' AS rule FROM {t} WHERE {cond}"
    for t, c, r, cond in _RULES)

TABLE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
  max(created_at) AS max_created_at, max(updated_at) AS max_updated_at, CAST(NULL AS BIGINT) AS max_change_seq FROM {t}"""
     for t in ["shop_categories", "shop_customers", "shop_products", "shop_orders", "shop_order_items",
               "shop_payments", "shop_reviews"]]
    + [f"""SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
  max(created_at) AS max_created_at, max(updated_at) AS max_updated_at, max(change_seq) AS max_change_seq FROM {t}"""
       for t in ["feed_categories", "feed_customers", "feed_products", "feed_orders", "feed_order_items"]])
