"""Sales, customer, product, payment and review analytics over the star
schema and the loaded raw tables.

Every report aggregates with partial (map-side) aggregation before any
shuffle; windows run only over already-aggregated rows (per month, per
product) and ranking over customers uses range-partitioned numbering rather
than a single-partition window.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.money import div_round, percent_round, to_money
from retailstar.operators.components import components
from retailstar.operators.keys import dense_keys
from retailstar.plans.star import date_col
from retailstar.scratch import written

def _month() -> Column:
    """First day of the order date's month."""
    return F.trunc("order_date", "month")


def _sum_or_null(c: str) -> Column:
    """Sum skipping NULLs, NULL when every value is NULL (Spark's ``sum``)."""
    return F.sum(c)


# --- orders and days -----------------------------------------------------------

def order_summary(fact: DataFrame) -> DataFrame:
    """One row per sold order: customer, status, counts and money sums."""
    return fact.groupBy("order_id").agg(
        F.min("customer_key").alias("customer_key"),
        F.min("order_date").alias("order_date"),
        F.min("order_status").alias("order_status"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.count_distinct("product_id").alias("distinct_products"),
        _sum_or_null("gross_amount").alias("gross_amount"),
        _sum_or_null("discounts").alias("discount_amount"),
        _sum_or_null("net_amount").alias("net_amount"),
        _sum_or_null("cost_amount").alias("cost_amount"),
        _sum_or_null("net_profit_amount").alias("net_profit_amount"),
    ).select("order_id", "customer_key", "order_date", "order_status", "lines", "units", "distinct_products",
             to_money(F.col("gross_amount"), 28).alias("gross_amount"),
             to_money(F.col("discount_amount"), 28).alias("discount_amount"),
             "net_amount", "cost_amount", "net_profit_amount")


def daily_sales_summary(fact: DataFrame) -> DataFrame:
    """Per order date: orders, lines, discounted lines, units and money totals."""
    return fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("discounts_flag") == "Discounted", 1)).alias("discounted_lines"),
        F.sum("quantity").alias("units"),
        F.sum("gross_amount").alias("gross_amount"),
        to_money(F.sum("discounts"), 28).alias("discount_amount"),
        F.sum("net_amount").alias("net_amount"),
        F.sum("net_profit_amount").alias("net_profit_amount"),
    )


def weekday_sales_profile(fact: DataFrame) -> DataFrame:
    """Net sales per weekday (1 = Monday … 7 = Sunday) and per trading day."""
    dated = fact.where(F.col("order_date").isNotNull())
    g = dated.groupBy((F.weekday("order_date") + 1).alias("day_of_week")).agg(
        F.min(F.date_format("order_date", "EEEE")).alias("day_name"),
        F.count_distinct("order_date").alias("days"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").alias("net_total"),
    )
    return g.select("day_of_week", "day_name", "days", "lines", "net_total",
                    to_money(div_round(F.col("net_total"), F.col("days")), 28).alias("avg_daily_net"))


def order_size_mix(fact: DataFrame) -> DataFrame:
    """Monthly lines, units and net sales per order-size band."""
    return fact.groupBy(_month().alias("month"), "order_size").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("net_amount").alias("net_total"))


def return_cancellation_rate(orders: DataFrame) -> DataFrame:
    """Monthly share of loaded orders cancelled and returned."""
    status = F.lower(F.trim(F.col("order_status")))
    g = orders.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(status == "cancelled", 1)).alias("cancelled"),
        F.count(F.when(status == "returned", 1)).alias("returned"),
    )
    return g.select("month", "orders", "cancelled", "returned",
                    (F.col("cancelled") / F.col("orders")).alias("cancel_rate"),
                    (F.col("returned") / F.col("orders")).alias("return_rate"))


def monthly_net(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(_month().alias("month")).agg(F.sum("net_amount").alias("net_total")))


def yoy_monthly_growth(fact: DataFrame) -> DataFrame:
    """Monthly net sales against the same month a year earlier.

    Both sides are one row per month, so the self-join is calendar-sized.
    """
    months = monthly_net(fact)
    prev = months.select(F.add_months("month", 12).alias("month"), F.col("net_total").alias("prev_year_total"))
    joined = months.join(prev, "month", "left")
    return joined.select("month", "net_total", "prev_year_total",
                         to_money(percent_round(F.col("net_total") - F.col("prev_year_total"),
                                                F.col("prev_year_total")), 28).alias("yoy_growth"))


# --- customers -----------------------------------------------------------------

def customer_lifetime_value(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per buying customer: first and last order, counts, spend, profit, AOV."""
    per_key = fact.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("net_amount").alias("net_total"),
        F.sum("net_profit_amount").alias("profit_total"),
    )
    joined = per_key.join(dim_customers.select("customer_key", "customer_id", "customer_name"), "customer_key")
    return joined.select("customer_id", "customer_key", "customer_name", "first_order_date", "last_order_date",
                         "orders", "lines", "units", "net_total", "profit_total",
                         to_money(div_round(F.col("net_total"), F.col("orders")), 28).alias("aov"))


def customer_360(dim_customers: DataFrame, fact: DataFrame, orders: DataFrame, payments: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    """One wide row per dimension customer: profile, sales, failed payments
    and reviews. Each side is aggregated to one row per customer before the
    joins."""
    sales = fact.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("net_amount").alias("net_total"),
        F.max("order_date").alias("last_order_date"))
    failed = (payments.where(F.lower(F.trim("payment_status")) == "failed")
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
              .join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
              .groupBy("customer_id").agg(F.sum("n").alias("failed_payments")))
    rating_ok = F.col("rating").between(1, 5)
    revs = reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.when(rating_ok, F.col("rating"))).alias("avg_rating"))
    out = (dim_customers.select("customer_key", "customer_id", "customer_name", "email", "city", "country",
                                "customer_segment", "age_group")
           .join(sales, "customer_key", "left").join(failed, "customer_id", "left").join(revs, "customer_id", "left"))
    return out.select(
        "customer_id", "customer_name", "email", "city", "country", "customer_segment", "age_group",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("net_total", F.lit(Decimal("0.00"))).cast("decimal(28,2)").alias("net_total"),
        "last_order_date",
        F.coalesce("failed_payments", F.lit(0)).cast("bigint").alias("failed_payments"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "avg_rating")


def _ntile_from_position(pos: Column, n: Column, groups: int) -> Column:
    """Group number 1…groups of 1-based position ``pos`` among ``n`` rows,
    groups differing in size by at most one, earlier groups larger."""
    base = F.floor(n / groups)
    rem = n - base * groups
    big = rem * (base + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (base + 1)) + 1).otherwise(
        rem + F.floor((pos - big - 1) / base) + 1).cast("int")


def rfm_scores(fact: DataFrame, as_of: dt.date | Column | None = None, groups: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1…5 by quintiles.

    Quintile positions come from range-partitioned numbering, so no step
    holds all customers in one task.
    """
    today = date_col(as_of)
    per = fact.groupBy("customer_key").agg(
        F.datediff(today, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("net_amount").alias("monetary"))
    n = F.lit(per.count())
    scored = per
    for name, order in (("r_score", F.col("recency_days").desc_nulls_first()),
                        ("f_score", F.col("frequency").asc_nulls_first()),
                        ("m_score", F.col("monetary").asc_nulls_first())):
        scored = dense_keys(scored, [order, F.col("customer_key").asc()], "_pos")
        scored = scored.withColumn(name, _ntile_from_position(F.col("_pos"), n, groups)).drop("_pos")
    return scored.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                         F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                  F.col("m_score").cast("string")).alias("rfm_segment"))


def _first_months(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy("customer_key").agg(F.trunc(F.min("order_date"), "month").alias("first_month")))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again N months later."""
    active = (fact.where(F.col("order_date").isNotNull())
              .select("customer_key", _month().alias("month")).distinct())
    first = _first_months(fact)
    sizes = first.groupBy(F.col("first_month").alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(first, "customer_key").select(
        F.col("first_month").alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("months_since"), "customer_key")
    counts = joined.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    out = counts.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "cohort_size", "active_customers",
                      (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def new_vs_returning_sales(fact: DataFrame) -> DataFrame:
    """Monthly customers, orders and net sales of first-time vs returning buyers."""
    lines = fact.where(F.col("order_date").isNotNull()).join(_first_months(fact), "customer_key")
    month = _month()
    kind = F.when(month == F.col("first_month"), "new").otherwise("returning")
    return lines.groupBy(month.alias("month"), kind.alias("customer_type")).agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("net_amount").alias("net_total"))


def sales_by_geography(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    joined = fact.join(dim_customers.select("customer_key", "country", "city"), "customer_key")
    return joined.groupBy("country", "city").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("net_amount").alias("net_total"),
        F.sum("net_profit_amount").alias("profit_total"))


def sales_by_customer_profile(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    joined = fact.join(dim_customers.select("customer_key", "customer_segment", "age_group", "gender"), "customer_key")
    g = joined.groupBy("customer_segment", "age_group", "gender").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("net_amount").alias("net_total"))
    return g.select("customer_segment", "age_group", "gender", "customers", "orders", "net_total",
                    to_money(div_round(F.col("net_total"), F.col("orders")), 28).alias("aov"))


def approx_monthly_active_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(_month().alias("month")).agg(
                F.count(F.lit(1)).alias("lines"),
                F.approx_count_distinct("customer_key", rsd).cast("double").alias("active_customers_estimate")))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of order net value per month."""
    orders = (fact.where(F.col("order_date").isNotNull())
              .groupBy("order_id").agg(F.min(_month()).alias("month"), F.sum("net_amount").alias("value"))
              .where(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = orders.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select("month", "orders", *[to_money(F.col("q")[i], 28).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# --- products ------------------------------------------------------------------

def customer_base_movements(fact: DataFrame, days: int = 90) -> DataFrame:
    """How the active customer base changes from month to month. A customer is
    active until ``days`` days after their latest line.

    Lines are first summed per customer and month. From one such month to the next,
    a customer churns in the month in whose course the time runs out, and returns
    in the next one with lines; if those are the same month, neither happened.
    """
    months = fact.where("order_date is not null").groupBy("customer_key", _month().alias("month")).agg(
        F.max("order_date").alias("last"), F.sum("net_amount").alias("spend"))
    by_time = Window.partitionBy("customer_key").orderBy("month")
    months = (months.withColumn("out", F.trunc(F.date_add("last", days + 1), "month"))
              .withColumn("out_before", F.lag("out").over(by_time)).withColumn("next", F.lead("month").over(by_time))
              .withColumn("spent", F.sum("spend").over(by_time)))
    came = F.when(F.col("out_before").isNull(), "joined").when(F.col("out_before") < F.col("month"), "returned")
    left = F.when(F.col("next").isNull() | (F.col("next") > F.col("out")), "churned")
    nothing = F.lit(0).cast("decimal(28,2)")
    moves = months.select(F.explode(F.array(F.struct("month", came.alias("move"), nothing.alias("spent")),
                                            F.struct(F.col("out").alias("month"), left.alias("move"), to_money(F.col("spent"), 28).alias("spent"))))
                          .alias("m")).select("m.*")
    counts = moves.groupBy("month").agg(*[F.count(F.when(F.col("move") == m, 1)).alias(m) for m in ("joined", "returned", "churned")],
                                        F.sum(F.when(F.col("move") == "churned", F.col("spent"))).alias("churned_spend"))
    span = fact.agg(F.trunc(F.min("order_date"), "month").alias("first"), F.trunc(F.max("order_date"), "month").alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # One row per calendar month from here on.
    change = F.col("joined") + F.col("returned") - F.col("churned")
    active = calendar.join(counts, "month", "left").fillna(0, ["joined", "returned", "churned"]).withColumn(
        "active_end", F.sum(change).over(Window.orderBy("month")))
    return active.select("month", (F.col("active_end") - change).alias("active_start"), "joined", "returned", "churned", "active_end",
                         F.coalesce(to_money(F.col("churned_spend"), 28), nothing).alias("churned_spend"))


def category_monthly_sales(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    joined = fact.join(dim_products.select("product_key", "category_id", F.col("category_name").alias("_cat")),
                       "product_key")
    g = joined.groupBy("category_id", _month().alias("month")).agg(
        F.max("_cat").alias("category_name"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("net_amount").alias("net_total"), F.sum("net_profit_amount").alias("profit_total"))
    return g.select("category_id", "category_name", "month", "lines", "units", "net_total", "profit_total",
                    to_money(percent_round(F.col("profit_total"), F.col("net_total")), 28).alias("margin_percent"))


def top_products_by_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products per month by net sales, ties included.

    The ranking window runs over one row per (month, product)."""
    per = (fact.where(F.col("order_date").isNotNull() & F.col("net_amount").isNotNull())
           .groupBy(_month().alias("month"), "product_id").agg(
               F.max("product_name").alias("product_name"),
               F.sum("net_amount").alias("net_total"), F.sum("quantity").alias("units")))
    ranked = per.withColumn("sales_rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("net_total").desc())))
    return ranked.where(F.col("sales_rank") <= k).select("month", "product_id", "product_name", "net_total", "units",
                                                          F.col("sales_rank").cast("int"))


def price_segment_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    joined = fact.join(dim_products.select("product_key", "price_segment", "margin_category"), "product_key")
    g = joined.groupBy("price_segment", "margin_category").agg(
        F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"), F.sum("net_amount").alias("net_total"),
        F.sum("net_profit_amount").alias("profit_total"),
        F.count(F.when(F.col("discounts_flag") == "Discounted", 1)).alias("_disc"))
    return g.select("price_segment", "margin_category", "products", "lines", "units", "net_total", "profit_total",
                    (F.col("_disc") / F.col("lines")).alias("discounted_share"))


def price_elasticity(fact: DataFrame, least_weeks: int = 3) -> DataFrame:
    """How strongly a product's weekly units respond to the price paid: the slope
    of ln(units) on ln(price) and its standard error, for products with at least
    ``least_weeks`` weeks of sales and two prices.

    Deviations from the means and residuals are taken row by row, as differences of
    sums of squares would lose the small ones. All windows share one shuffle.
    """
    weeks = (fact.where("quantity > 0 and net_amount is not null and order_date is not null")
             .groupBy("product_id", F.trunc("order_date", "week").alias("week"))
             .agg(F.sum("quantity").alias("units"), F.sum("net_amount").alias("net")))
    weeks = weeks.withColumn("price", div_round(F.col("net"), F.col("units"))).where("price > 0")
    product = Window.partitionBy("product_id")
    x, y = F.log(F.col("price").cast("double")), F.log(F.col("units").cast("double"))
    apart = (weeks.withColumn("prices", F.max("price").over(product) - F.min("price").over(product)).where("prices > 0")
             .select("product_id", (x - F.avg(x).over(product)).alias("x"), (y - F.avg(y).over(product)).alias("y")))
    apart = apart.withColumn("slope", F.sum(F.col("x") * F.col("y")).over(product) / F.sum(F.col("x") * F.col("x")).over(product))
    residual = F.col("y") - F.col("slope") * F.col("x")
    fitted = apart.groupBy("product_id").agg(F.count(F.lit(1)).alias("weeks"), F.first("slope").alias("slope"),
                                             F.sum(residual * residual).alias("unexplained"), F.sum(F.col("x") * F.col("x")).alias("spread"))
    error = F.sqrt(F.col("unexplained") / (F.col("weeks") - 2) / F.col("spread"))
    # Adding 0.0 turns a negative zero into zero.
    return fitted.where(F.col("weeks") >= least_weeks).select(
        "product_id", "weeks", (F.round("slope", 2) + F.lit(0.0)).alias("elasticity"), (F.round(error, 2) + F.lit(0.0)).alias("std_error"))


def loss_making_products(fact: DataFrame) -> DataFrame:
    loss = F.col("net_profit_amount") < 0
    g = fact.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.count(F.when(loss, 1)).alias("loss_lines"),
        F.sum(F.when(loss, F.col("net_profit_amount"))).alias("loss_total"),
        F.count(F.lit(1)).alias("lines"))
    return g.where(F.col("loss_lines") > 0).select(
        "product_id", "product_name", "loss_lines", "loss_total", "lines",
        (F.col("loss_lines") / F.col("lines")).alias("loss_share"))


def stock_cover(dim_products: DataFrame, fact: DataFrame, as_of: dt.date | Column | None = None,
                window_days: int = 30) -> DataFrame:
    """Days of stock left per product at the last ``window_days`` days' rate."""
    today = date_col(as_of)
    recent = (fact.where((F.col("order_date") >= F.date_sub(today, window_days - 1)) & (F.col("order_date") <= today))
              .groupBy("product_id").agg(F.sum("quantity").alias("units_30d")))
    out = dim_products.select("product_id", "stock_quantity", "stock_status").join(recent, "product_id", "left")
    units = F.coalesce("units_30d", F.lit(0))
    rate = units / F.lit(float(window_days))
    return out.select("product_id", "stock_quantity", "stock_status", units.alias("units_30d"),
                      rate.alias("daily_rate"),
                      F.when((rate > 0) & F.col("stock_quantity").isNotNull(),
                             F.col("stock_quantity") / rate).alias("days_of_cover"))


def heavy_hitter_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all units sold (positive lines).

    Units are summed exactly with partial aggregation, which is as cheap as
    a sketch here: the output has one row per product."""
    positive = fact.where(F.col("quantity") > 0)
    per = positive.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = positive.agg(F.sum("quantity")).first()[0] or 0
    return per.where(F.col("units") >= F.lit(min_share * total)).select(
        "product_id", F.col("units").cast("double").alias("units_estimate"),
        (F.col("units") / F.lit(float(total) if total else None)).alias("share_estimate"))


# --- payments ------------------------------------------------------------------

def _status(c: str = "payment_status") -> Column:
    return F.lower(F.trim(F.col(c)))


def order_payment_status(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each loaded order reconciled with its payments."""
    completed = _status() == "completed"
    per = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(_status() == "failed", 1)).alias("failed_attempts"),
        F.max(F.struct("payment_date", "id", _status().alias("s"))).alias("_last"),
        F.max(completed).alias("is_paid"),
        F.min(F.when(completed, F.col("payment_date"))).alias("first_paid_date"))
    out = orders.select(F.col("id").alias("order_id"), "order_date").join(per, "order_id", "left")
    return out.select(
        "order_id", F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"),
        F.col("_last.s").alias("last_status"),
        F.coalesce("is_paid", F.lit(False)).alias("is_paid"),
        "first_paid_date",
        F.datediff("first_paid_date", "order_date").alias("days_to_pay"),
        (F.col("first_paid_date") < F.col("order_date")).alias("paid_before_order"))


def payment_method(c: Column) -> Column:
    """Trimmed, lower-cased, runs of spaces or hyphens as one underscore."""
    return F.regexp_replace(F.lower(F.trim(c)), "[ -]+", "_")


def payment_method_mix(payments: DataFrame) -> DataFrame:
    g = payments.groupBy(F.trunc("payment_date", "month").alias("month"),
                         payment_method(F.col("payment_method")).alias("method")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(_status() == "completed", 1)).alias("completed"),
        F.count(F.when(_status() == "failed", 1)).alias("failed"))
    return g.select("month", "method", "attempts", "completed", "failed",
                    (F.col("failed") / F.col("attempts")).alias("failure_rate"))


# --- reviews and contacts --------------------------------------------------------

# Strip leading and trailing Unicode white space.
_OUTER_WHITE = r"(?U)^\s+|\s+$"


def product_rating_summary(reviews: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Valid (1–5) ratings per product, reposted reviews counted once."""
    valid = (reviews.where(F.col("rating").between(1, 5))
             .dropDuplicates(["customer_id", "product_id", "rating", "review_text", "review_date"]))
    g = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.avg(F.when(F.col("rating") == 5, 1.0).otherwise(0.0)).alias("five_star_share"),
        F.avg(F.when(F.col("rating") == 1, 1.0).otherwise(0.0)).alias("one_star_share"))
    names = dim_products.select("product_id", "product_name")
    return g.join(names, "product_id", "left").select("product_id", "product_name", "reviews", "avg_rating",
                                                       "five_star_share", "one_star_share")


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews posted more than once by one customer for one product with the
    same text (outer white space and case ignored)."""
    text = F.lower(F.regexp_replace(F.col("review_text"), _OUTER_WHITE, ""))
    keyed = reviews.select("id", "customer_id", "product_id", text.alias("t")).where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("t").isNotNull() & (F.col("t") != ""))
    g = keyed.groupBy("customer_id", "product_id", "t").agg(
        F.min("id").alias("first_review_id"), F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("id")).alias("review_ids"))
    return g.where(F.col("copies") > 1).select("customer_id", "product_id", "first_review_id", "copies", "review_ids")


def customer_contacts(customers: DataFrame) -> DataFrame:
    """``id``, ``contact_type`` and ``contact``: emails without outer white space
    and in lower case, phone numbers as digits; empty ones are left out."""
    email = F.lower(F.regexp_replace(F.col("email"), _OUTER_WHITE, ""))
    phone = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    contacts = customers.select("id", F.lit("email").alias("contact_type"), email.alias("contact")).unionByName(
        customers.select("id", F.lit("phone").alias("contact_type"), phone.alias("contact")))
    return contacts.where(F.col("contact").isNotNull() & (F.col("contact") != "")).distinct()


def customer_identities(customers: DataFrame) -> DataFrame:
    """Which customer ids are one person: ``customer_id``, ``person_id`` (the
    smallest id of the person) and ``person_ids`` (how many there are).

    Ids that share a contact are each linked to the smallest of them, never to
    one another, so a contact that very many ids share costs one link per id.
    """
    contacts = written(customer_contacts(customers), "contacts")
    shared = (contacts.groupBy("contact_type", "contact").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("ids"))
              .where("ids > 1").drop("ids"))
    links = contacts.join(shared, ["contact_type", "contact"]).select(F.col("id").alias("a"), "b")
    people = written(components(links), "people")
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("person_ids"))
    linked = people.join(sizes, "component").select("id", F.col("component").alias("person_id"), "person_ids")
    return customers.select("id").join(linked, "id", "left").select(
        F.col("id").alias("customer_id"), F.coalesce("person_id", "id").alias("person_id"), F.coalesce("person_ids", F.lit(1)).alias("person_ids"))


def shared_contact_customers(customers: DataFrame) -> DataFrame:
    """Emails and phone numbers held by several customer ids once case, outer
    white space (emails) or everything but digits (phones) is ignored."""
    contacts = customer_contacts(customers)
    g = contacts.groupBy("contact_type", "contact").agg(
        F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("id")).alias("customer_ids"))
    return g.where(F.col("customers") > 1)
