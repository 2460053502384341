"""Reference SQL (DuckDB dialect) for the loaded raw tables, the dimensions
and the fact, written independently of the Spark plans and used by the tests
to check them. Delivered tables are expected as views under their delivered
names (shop_customers, ...). Built as text once, at import.

Money results that Spark rounds are computed here on whole cents with
integer arithmetic, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from retailstar.schemas import RAW_TABLES, SOURCE_NAMES

AS_OF = "DATE '2026-07-01'"
NOW = "TIMESTAMP '2026-07-01 00:00:00'"

# Word-break characters of title case: white space and ASCII punctuation
# except the apostrophe (same set as the Spark rule).
_BREAK = r"\s!-&(-/:-@\[-`{-~"


def sql_title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(lower({expr}), '[^{_BREAK}]*[{_BREAK}]|[^{_BREAK}]+'), "
            f"lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '')")


def sql_trim(expr: str) -> str:
    return f"trim({expr}, ' ')"


def sql_round_div(n: str, d: str) -> str:
    """round(n / d) to an integer, halves away from zero, for integer n and d."""
    return (f"(CASE WHEN ({d}) = 0 OR ({d}) IS NULL OR ({n}) IS NULL THEN NULL ELSE "
            f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def sql_from_cents(cents_expr: str, precision: int = 28) -> str:
    """Whole cents back to DECIMAL(precision, 2), exactly."""
    return f"CAST(CAST({cents_expr} AS DECIMAL(30,0)) * 0.01 AS DECIMAL({precision},2))"


def sql_cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def _loaded(table: str) -> str:
    t = RAW_TABLES[table]
    cols = ", ".join(t.column_names)
    src = SOURCE_NAMES[table]
    conds = [f"{c} IS NOT NULL" for c in t.not_null]
    conds += [f"coalesce(length({c}), 0) <= {n}" for c, n in t.max_length.items()]
    conds += [f"({c} IS NULL OR TRY_CAST({c} AS DECIMAL(10,2)) IS NOT NULL)" for c in t.money_columns]
    select_cols = ", ".join(c if c not in ("created_at", "updated_at") else f"coalesce({c}, {NOW}) AS {c}"
                            for c in t.column_names)
    return (f"{table}_distinct AS (SELECT DISTINCT {cols} FROM {src}),\n"
            f"raw_{table} AS (SELECT {select_cols} FROM {table}_distinct WHERE {' AND '.join(conds)} "
            f"AND id IN (SELECT id FROM {table}_distinct GROUP BY id HAVING count(*) = 1))")


LOADED_TABLES_CTES = ",\n".join(_loaded(t) for t in RAW_TABLES)

_DAYS = f"({AS_OF} - signup_date)"
_AGE = f"(year({AS_OF}) - year(dob))"

DIM_CUSTOMERS_CTE = f"""dim_customers AS (
SELECT row_number() OVER (ORDER BY id) AS customer_key, id AS customer_id,
  CASE WHEN first_name IS NULL OR last_name IS NULL THEN NULL
       ELSE {sql_title(sql_trim("first_name || ' ' || last_name"))} END AS customer_name,
  lower({sql_trim('email')}) AS email, {sql_trim('phone')} AS phone,
  upper({sql_trim('city')}) AS city, upper({sql_trim('country')}) AS country,
  CASE WHEN lower({sql_trim('gender')}) = 'male' THEN 'M' WHEN lower({sql_trim('gender')}) = 'female' THEN 'F' END AS gender,
  signup_date, year(signup_date) AS signup_year, month(signup_date) AS signup_month,
  quarter(signup_date) AS signup_quarter, {_DAYS} AS days_as_customer,
  CASE WHEN {_DAYS} > 730 THEN 'Super Loyal' WHEN {_DAYS} > 365 THEN 'Loyal' WHEN {_DAYS} > 180 THEN 'Champion'
       WHEN {_DAYS} > 90 THEN 'Regular' WHEN {_DAYS} > 45 THEN 'New' ELSE 'Very New' END AS customer_segment,
  dob, {_AGE} AS age,
  CASE WHEN {_AGE} BETWEEN 13 AND 19 THEN 'Teenage' WHEN {_AGE} BETWEEN 20 AND 30 THEN 'Young Adult'
       WHEN {_AGE} BETWEEN 31 AND 40 THEN 'Adult' WHEN {_AGE} BETWEEN 41 AND 59 THEN 'Mid Age'
       WHEN {_AGE} > 59 THEN 'Senior Citizen' ELSE 'Unknown' END AS age_group
FROM raw_customers)"""

_MARGIN_C = sql_cents("p.sale_price - p.cost_price")
_SALE_C = sql_cents("p.sale_price")

DIM_PRODUCTS_CTE = f"""dim_products AS (
SELECT row_number() OVER (ORDER BY p.id) AS product_key, p.id AS product_id, p.category_id,
  {sql_title(sql_trim('p.product_name'))} AS product_name,
  {sql_title(sql_trim('c.category_name'))} AS category_name,
  p.sale_price, p.cost_price, p.sale_price - p.cost_price AS profit_margin,
  CAST(CAST({sql_round_div(f"{_MARGIN_C} * 10000", _SALE_C)} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS profit_percent,
  p.stock_quantity,
  CASE WHEN p.stock_quantity > 100 THEN 'High Stock' WHEN p.stock_quantity > 50 THEN 'Medium'
       WHEN p.stock_quantity > 25 THEN 'Low Stock' ELSE 'Out of Stock' END AS stock_status,
  CASE WHEN p.sale_price > 1000 THEN 'Luxury' WHEN p.sale_price > 750 THEN 'Premium' WHEN p.sale_price > 500 THEN 'High Price'
       WHEN p.sale_price > 250 THEN 'In Budget' WHEN p.sale_price > 100 THEN 'Economy' ELSE 'Low Price' END AS price_segment,
  CASE WHEN p.sale_price = 0 OR p.sale_price IS NULL OR p.cost_price IS NULL THEN 'Low Margin'
       WHEN {_MARGIN_C} * 100 > 50 * {_SALE_C} AND p.sale_price > 0 OR {_MARGIN_C} * 100 < 50 * {_SALE_C} AND p.sale_price < 0 THEN 'High Margin'
       WHEN {_MARGIN_C} * 100 > 25 * {_SALE_C} AND p.sale_price > 0 OR {_MARGIN_C} * 100 < 25 * {_SALE_C} AND p.sale_price < 0 THEN 'Medium Margin'
       ELSE 'Low Margin' END AS margin_category
FROM raw_products p JOIN raw_category c ON p.category_id = c.id)"""

FACT_SALES_CTE = """fact_sales AS (
SELECT row_number() OVER (ORDER BY o.id, oi.id) AS sales_key, o.id AS order_id, oi.id AS order_items_id,
  dc.customer_key, dc.customer_name, dp.product_key, dp.product_name, o.order_date, o.order_status,
  oi.product_id, oi.quantity, oi.unit_price, oi.discounts,
  CASE WHEN oi.discounts > 0 THEN 'Discounted' ELSE 'Full Price' END AS discounts_flag,
  CAST(oi.quantity * oi.unit_price AS DECIMAL(18,2)) AS gross_amount,
  CAST(oi.quantity * oi.unit_price - oi.discounts AS DECIMAL(18,2)) AS net_amount,
  CAST(oi.quantity * dp.cost_price AS DECIMAL(18,2)) AS cost_amount,
  CAST(oi.quantity * oi.unit_price - oi.discounts - oi.quantity * dp.cost_price AS DECIMAL(18,2)) AS net_profit_amount,
  CASE WHEN oi.quantity >= 10 THEN 'Bulk Order' WHEN oi.quantity >= 5 THEN 'Mid Size'
       WHEN oi.quantity >= 2 THEN 'Small Order' ELSE 'Single Order' END AS order_size
FROM raw_orders o JOIN raw_order_items oi ON o.id = oi.order_id
JOIN dim_customers dc ON o.customer_id = dc.customer_id
JOIN dim_products dp ON oi.product_id = dp.product_id)"""

STAR_CTES = ",\n".join([LOADED_TABLES_CTES, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, FACT_SALES_CTE])


def with_star(body: str) -> str:
    """Prefix a query body with the loaded tables, dimensions and fact."""
    return f"WITH {STAR_CTES}\n{body}"


LOAD_RAW_SQL = {t: f"WITH {LOADED_TABLES_CTES}\nSELECT * FROM raw_{t}" for t in RAW_TABLES}
DIM_CUSTOMERS_SQL = with_star("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_star(f"SELECT *, CAST({NOW} AS TIMESTAMPTZ) AS dim_products_updated FROM dim_products")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")
