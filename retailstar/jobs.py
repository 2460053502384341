"""Runnable jobs: each reads the delivered shop tables from a folder and
returns the result as a DataFrame; ``full_star_build`` also writes the
warehouse layers.

Clock parameters default to the delivered snapshot's day (``SNAPSHOT_AS_OF``)
so that reruns are reproducible; pass ``as_of`` / ``now`` for other loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import catalog, operations, warehouse
from retailstar.operators.changes import apply_changes, capture_changes, net_changes
from retailstar.operators import quality as quality_checks
from retailstar.plans import analytics, baskets, history, models, quality, refresh, reports
from retailstar.plans.star import build_dim_products, build_star, RAW_ORDER
from retailstar.schemas import FEED_NAMES, SOURCE_NAMES
from retailstar.scratch import new_folder, written
from retailstar.sources.feeds import feed_path, read_feed
from retailstar.streaming import daily_totals, jobs as streaming_jobs
from retailstar.sources.raw import read_and_load, read_source

SNAPSHOT_AS_OF = dt.date(2026, 7, 1)
SNAPSHOT_NOW = dt.datetime(2026, 7, 1, 0, 0, 0)


def _load_table(spark: SparkSession, source_dir: str, table: str, now: dt.datetime) -> DataFrame:
    """Replace a raw table and its quarantine by a delivery; returns the table."""
    if table in FEED_NAMES:
        return warehouse.store_raw(spark, source_dir, table, now)
    result = read_and_load(spark, source_dir, table, now)
    catalog.replace_table(result.quarantine, f"raw.{table}_quarantine")
    return catalog.replace_table(result.accepted, f"raw.{table}")


def _load(spark: SparkSession, source_dir: str, table: str, now: dt.datetime) -> DataFrame:
    return read_and_load(spark, source_dir, table, now).accepted


def load_raw_categories(spark, source_dir, now=SNAPSHOT_NOW):
    """Accepted rows of the raw category table."""
    return _load_table(spark, source_dir, "category", now)


def load_raw_customers(spark, source_dir, now=SNAPSHOT_NOW):
    return _load_table(spark, source_dir, "customers", now)


def load_raw_products(spark, source_dir, now=SNAPSHOT_NOW):
    return _load_table(spark, source_dir, "products", now)


def load_raw_orders(spark, source_dir, now=SNAPSHOT_NOW):
    return _load_table(spark, source_dir, "orders", now)


def load_raw_order_items(spark, source_dir, now=SNAPSHOT_NOW):
    return _load_table(spark, source_dir, "order_items", now)


def load_raw_payments(spark, source_dir, now=SNAPSHOT_NOW):
    return _load_table(spark, source_dir, "payments", now)


def load_raw_reviews(spark, source_dir, now=SNAPSHOT_NOW):
    return _load_table(spark, source_dir, "reviews", now)


def dim_customers(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    """The customer dimension of a delivery. Where a fact is stored, both dimensions
    and the fact are replaced together, so that their keys always fit."""
    warehouse.ensure_star(spark, source_dir, as_of, now, only="analytics.dim_customers")
    return warehouse.read(spark, "analytics.dim_customers")


def dim_products(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    warehouse.ensure_star(spark, source_dir, as_of, now, only="analytics.dim_products")
    return warehouse.read(spark, "analytics.dim_products")


def fact_sales(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    warehouse.ensure_star(spark, source_dir, as_of, now)
    return warehouse.read(spark, "analytics.fact_sales")


def _report(spark, source_dir, view, as_of, now):
    """Publish one report over the stored star of a delivery."""
    warehouse.ensure_star(spark, source_dir, as_of, now)
    return reports.publish(spark, view, as_of)


def sales_forecast(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    return _report(spark, source_dir, "sales_forecast_view", as_of, now)


def churned_customers(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    return _report(spark, source_dir, "churned_customers_view", as_of, now)


def product_demand(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    return _report(spark, source_dir, "product_demand_view", as_of, now)


def discount_impact(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    return _report(spark, source_dir, "discount_flag_view", as_of, now)


def mom_growth(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    return _report(spark, source_dir, "mom_growth_view", as_of, now)


def mom_growth_preview(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW, n: int = 5):
    """Any five rows of the month-over-month report."""
    return reports.preview(mom_growth(spark, source_dir, as_of, now), n)


def run_full_build(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_AS_OF,
                   now: dt.datetime = SNAPSHOT_NOW) -> DataFrame:
    """Create the layers, replace the seven raw tables (quarantines beside
    them), build the dimensions and then the fact from the written tables,
    and publish the five report views, which show every later refresh too.

    Returns one row per object written with its row count. A rerun with the
    same inputs replaces every object and gives the same rows.
    """
    catalog.create_layers(spark)
    raw = warehouse.at_once({t: lambda t=t: _load_table(spark, source_dir, t, now) for t in RAW_ORDER})
    warehouse.store_star(spark, as_of, now)
    stored = {f"raw.{t}": rows for t, rows in raw.items()} | {name: warehouse.read(spark, name) for name in warehouse.KEYED}
    stored |= {f"reports.{view}": reports.publish(spark, view, as_of) for view in reports.VIEWS}
    counts = warehouse.at_once({name: rows.count for name, rows in stored.items()})
    return spark.createDataFrame(list(counts.items()), "object_name string, row_count long")


def full_star_build(spark, source_dir):
    return run_full_build(spark, source_dir)


# --- analytics -----------------------------------------------------------------


def _star(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    """The star for a report, which needs no line numbers."""
    return build_star(spark, source_dir, as_of, now, numbered=False)


def order_summary(spark, source_dir):
    return analytics.order_summary(_star(spark, source_dir).fact_sales)


def daily_sales_summary(spark, source_dir):
    return analytics.daily_sales_summary(_star(spark, source_dir).fact_sales)


def weekday_sales_profile(spark, source_dir):
    return analytics.weekday_sales_profile(_star(spark, source_dir).fact_sales)


def order_size_mix(spark, source_dir):
    return analytics.order_size_mix(_star(spark, source_dir).fact_sales)


def return_cancellation_rate(spark, source_dir, now=SNAPSHOT_NOW):
    return analytics.return_cancellation_rate(_load(spark, source_dir, "orders", now))


def yoy_monthly_growth(spark, source_dir):
    return analytics.yoy_monthly_growth(_star(spark, source_dir).fact_sales)


def customer_lifetime_value(spark, source_dir):
    star = _star(spark, source_dir)
    return analytics.customer_lifetime_value(star.fact_sales, star.dim_customers)


def customer_360(spark, source_dir, now=SNAPSHOT_NOW):
    star = _star(spark, source_dir, now=now)
    return analytics.customer_360(star.dim_customers, star.fact_sales, star.raw["orders"],
                                  _load(spark, source_dir, "payments", now), _load(spark, source_dir, "reviews", now))


def rfm_scores(spark, source_dir, as_of=SNAPSHOT_AS_OF):
    return analytics.rfm_scores(_star(spark, source_dir, as_of).fact_sales, as_of)


def cohort_retention(spark, source_dir):
    return analytics.cohort_retention(_star(spark, source_dir).fact_sales)


def customer_base_movements(spark, source_dir):
    """Customers who joined, came back or churned in each month."""
    return analytics.customer_base_movements(_star(spark, source_dir).fact_sales)


def new_vs_returning_sales(spark, source_dir):
    return analytics.new_vs_returning_sales(_star(spark, source_dir).fact_sales)


def sales_by_geography(spark, source_dir):
    star = _star(spark, source_dir)
    return analytics.sales_by_geography(star.fact_sales, star.dim_customers)


def sales_by_customer_profile(spark, source_dir):
    star = _star(spark, source_dir)
    return analytics.sales_by_customer_profile(star.fact_sales, star.dim_customers)


def approx_monthly_active_customers(spark, source_dir):
    return analytics.approx_monthly_active_customers(_star(spark, source_dir).fact_sales)


def approx_order_value_quantiles(spark, source_dir):
    return analytics.approx_order_value_quantiles(_star(spark, source_dir).fact_sales)


def category_monthly_sales(spark, source_dir):
    star = _star(spark, source_dir)
    return analytics.category_monthly_sales(star.fact_sales, star.dim_products)


def top_products_by_month(spark, source_dir, k: int = 10):
    return analytics.top_products_by_month(_star(spark, source_dir).fact_sales, k)


def price_segment_performance(spark, source_dir):
    star = _star(spark, source_dir)
    return analytics.price_segment_performance(star.fact_sales, star.dim_products)


def price_elasticity(spark, source_dir):
    """How strongly each product's sales respond to its price."""
    return analytics.price_elasticity(_star(spark, source_dir).fact_sales)


def loss_making_products(spark, source_dir):
    return analytics.loss_making_products(_star(spark, source_dir).fact_sales)


def stock_cover(spark, source_dir, as_of=SNAPSHOT_AS_OF):
    star = _star(spark, source_dir, as_of)
    return analytics.stock_cover(star.dim_products, star.fact_sales, as_of)


def heavy_hitter_products(spark, source_dir):
    return analytics.heavy_hitter_products(_star(spark, source_dir).fact_sales)


def product_pairs(spark, source_dir, min_orders: int = 20):
    """Products bought together in at least ``min_orders`` orders."""
    return baskets.product_pairs(_star(spark, source_dir).fact_sales, min_orders)


def recommend_products(spark, source_dir, k: int = 10):
    """``k`` products for each buying customer that they have not bought yet."""
    return baskets.recommend_products(_star(spark, source_dir).fact_sales, k)


def customer_identities(spark, source_dir, now=SNAPSHOT_NOW):
    """The person behind each customer id."""
    return analytics.customer_identities(_load(spark, source_dir, "customers", now))


def order_payment_status(spark, source_dir, now=SNAPSHOT_NOW):
    return analytics.order_payment_status(_load(spark, source_dir, "orders", now),
                                          _load(spark, source_dir, "payments", now))


def payment_method_mix(spark, source_dir, now=SNAPSHOT_NOW):
    return analytics.payment_method_mix(_load(spark, source_dir, "payments", now))


def product_rating_summary(spark, source_dir, now=SNAPSHOT_NOW):
    return analytics.product_rating_summary(_load(spark, source_dir, "reviews", now),
                                            build_dim_products(_load(spark, source_dir, "products", now),
                                                               _load(spark, source_dir, "category", now), now))


def repeated_reviews(spark, source_dir, now=SNAPSHOT_NOW):
    return analytics.repeated_reviews(_load(spark, source_dir, "reviews", now))


def shared_contact_customers(spark, source_dir, now=SNAPSHOT_NOW):
    return analytics.shared_contact_customers(_load(spark, source_dir, "customers", now))


# --- quality -------------------------------------------------------------------

def _stored(spark, source_dir):
    """The seven raw tables exactly as delivered."""
    return {t: read_source(spark, f"{source_dir.rstrip('/')}/{n}.parquet") for t, n in SOURCE_NAMES.items()}


def duplicate_key_report(spark, source_dir):
    return quality.duplicate_key_report(_stored(spark, source_dir))


def orphan_reference_report(spark, source_dir):
    return quality.orphan_reference_report(_stored(spark, source_dir))


def invalid_value_report(spark, source_dir):
    return quality.invalid_value_report(_stored(spark, source_dir))


def table_freshness(spark, source_dir):
    feeds = {t: read_feed(spark, source_dir, t) for t in FEED_NAMES}
    return quality.table_freshness(_stored(spark, source_dir), feeds)


# --- change feeds --------------------------------------------------------------

def _apply(spark, source_dir, table, now=SNAPSHOT_NOW):
    return apply_changes(_load(spark, source_dir, table, now), read_feed(spark, source_dir, table), table)[0]


def _merge_changes(spark, source_dir, table, now=SNAPSHOT_NOW):
    """Merge a feed into the stored raw table, which is loaded first if it does
    not hold this delivery; changes that break a rule go to a quarantine."""
    if not warehouse.holds_delivery(spark, source_dir, table):
        warehouse.store_raw(spark, source_dir, table, now)
    warehouse.merge_feed(spark, table, read_feed(spark, source_dir, table), "feed")
    return warehouse.read(spark, f"raw.{table}")


def apply_category_changes(spark, source_dir):
    """The raw category table after every change in its feed."""
    return _merge_changes(spark, source_dir, "category")


def apply_customer_changes(spark, source_dir):
    return _merge_changes(spark, source_dir, "customers")


def apply_product_changes(spark, source_dir):
    return _merge_changes(spark, source_dir, "products")


def apply_order_changes(spark, source_dir):
    return _merge_changes(spark, source_dir, "orders")


def apply_order_item_changes(spark, source_dir):
    return _merge_changes(spark, source_dir, "order_items")


def net_order_item_changes(spark, source_dir):
    """Each order line's whole feed history collapsed to its net effect."""
    return net_changes(read_feed(spark, source_dir, "order_items"), "order_items")


def capture_product_changes(spark, source_dir, now=SNAPSHOT_NOW):
    """Change rows turning the loaded products into the products after their feed."""
    before = _load(spark, source_dir, "products", now)
    return capture_changes(before, _apply(spark, source_dir, "products", now), "products")


def _refresh(spark, source_dir, tables, as_of, now, from_build=False, only=None):
    """Merge some feeds into the stored star of a delivery, or into ``only`` one
    dimension: as the last refresh left it or, with ``from_build``, as it was built."""
    warehouse.ensure_star(spark, source_dir, as_of, now, refreshed=not from_build, only=only)
    warehouse.refresh(spark, {t: read_feed(spark, source_dir, t) for t in tables}, as_of, now)


def refreshed_dim_customers(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    _refresh(spark, source_dir, ["customers"], as_of, now, only="analytics.dim_customers")
    return warehouse.read(spark, "analytics.dim_customers")


def refreshed_dim_products(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=None):
    """The product dimension after the product and category feeds; rows that they
    change are stamped with ``now``, by default the current time."""
    _refresh(spark, source_dir, ["products", "category"], as_of, now, only="analytics.dim_products")
    return warehouse.read(spark, "analytics.dim_products")


def refreshed_category_names(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    _refresh(spark, source_dir, ["category"], as_of, now, from_build=True, only="analytics.dim_products")
    return warehouse.read(spark, "analytics.dim_products")


def refreshed_fact_sales(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    """The fact after all five feeds."""
    _refresh(spark, source_dir, FEED_NAMES, as_of, now)
    return warehouse.read(spark, "analytics.fact_sales")


def _merged_history(spark, source_dir, table):
    """Merge a feed into its stored raw table and return all changes to it."""
    _merge_changes(spark, source_dir, table)
    return warehouse.change_history(spark, table)


def product_history(spark, source_dir):
    """Every product's past names, categories and prices, stored as a table."""
    changes = _merged_history(spark, source_dir, "products")
    return catalog.replace_table(history.product_history(changes, warehouse.read(spark, "raw.products")), "analytics.product_history")


def order_status_times(spark, source_dir):
    """How orders move between statuses, and how long they stay in each."""
    return history.order_status_times(_merged_history(spark, source_dir, "orders"))


def rejected_feed_changes(spark, source_dir):
    """Every change that could not be applied to a raw table, with the reason. Its
    feed rows are kept in ``raw.<table>_unapplied``."""
    def rejected(table):
        changes = _merged_history(spark, source_dir, table)
        found = written(history.unapplied_changes(changes, table), "rejected")
        catalog.replace_table(changes.drop("reason").join(found, ["id", "change_seq"]), f"raw.{table}_unapplied")
        return found.select(F.lit(FEED_NAMES[table]).alias("feed"), "id", "change_seq", "reason")

    return quality_checks.union_all(list(warehouse.at_once({t: lambda t=t: rejected(t) for t in FEED_NAMES}).values()))


def incremental_refresh_timing(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    """One refresh from all feeds over the freshly stored star, with its time."""
    warehouse.ensure_star(spark, source_dir, as_of, now)
    return operations.timed_refresh(spark, {t: read_feed(spark, source_dir, t) for t in FEED_NAMES}, as_of, now)


def restate_monthly_sales(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW):
    """The sales of each month before and after the feeds and a rebuild."""
    warehouse.ensure_star(spark, source_dir, as_of, now)
    return operations.restate_sales(spark, {t: read_feed(spark, source_dir, t) for t in FEED_NAMES}, as_of, now)


def update_customer_bands(spark, source_dir, new_date=SNAPSHOT_AS_OF, days=30, now=SNAPSHOT_NOW):
    """Customers whose band changes when the dimension moves on by ``days`` to ``new_date``."""
    warehouse.ensure_star(spark, source_dir, new_date - dt.timedelta(days), now, only="analytics.dim_customers")
    return operations.move_customers_to(spark, new_date)


def unmatched_sales_lines(spark, source_dir):
    """Final order lines that cannot enter the fact, with the first missing link."""
    return refresh.unmatched_sales_lines(*(_apply(spark, source_dir, t) for t in
                                           ("order_items", "orders", "customers", "products", "category")))


# --- streaming -----------------------------------------------------------------

def _run_root(spark, name):
    return new_folder(spark, name)


def _feed_paths(source_dir, tables):
    return {t: feed_path(source_dir, t) for t in tables}


def continuous_star_refresh(spark, source_dir, as_of=SNAPSHOT_AS_OF, now=SNAPSHOT_NOW, root=None):
    """Stream all five feeds into the stored raw tables, dimensions and fact (one
    run over everything delivered) and return the refreshed fact."""
    root = root or _run_root(spark, "continuous_star_refresh")
    warehouse.ensure_star(spark, source_dir, as_of, now)
    streaming_jobs.run_continuous_refresh(spark, _feed_paths(source_dir, FEED_NAMES), root, as_of, now, trigger={"availableNow": True})
    return warehouse.read(spark, "analytics.fact_sales")


def feed_change_counts(spark, source_dir, root=None):
    root = root or _run_root(spark, "feed_change_counts")
    streaming_jobs.log_feeds(spark, _feed_paths(source_dir, FEED_NAMES), root, trigger={"availableNow": True})
    return streaming_jobs.feed_change_counts(spark, root)


def streaming_new_orders_per_day(spark, source_dir, now=SNAPSHOT_NOW, root=None):
    root = root or _run_root(spark, "new_orders_per_day")
    streaming_jobs.log_feeds(spark, _feed_paths(source_dir, ["orders"]), root, trigger={"availableNow": True})
    return streaming_jobs.new_orders_per_day(spark, root, _load(spark, source_dir, "orders", now))


def live_daily_sales(spark, source_dir, now=SNAPSHOT_NOW, root=None):
    """Daily sales after streaming all changes of orders and order lines."""
    root = root or _run_root(spark, "live_daily_sales")
    tables = ["orders", "order_items"]
    for table in tables:
        if not warehouse.holds_delivery(spark, source_dir, table):
            warehouse.store_raw(spark, source_dir, table, now)
    streaming_jobs.run_live_daily_sales(spark, _feed_paths(source_dir, tables), root, trigger={"availableNow": True})
    return daily_totals.daily_sales(spark)


# --- learned analytics ---------------------------------------------------------

def customer_segmentation_kmeans(spark, source_dir, as_of=SNAPSHOT_AS_OF, k: int = 5):
    """Five behaviour clusters of buying customers (k-means)."""
    star = _star(spark, source_dir, as_of)
    clv = analytics.customer_lifetime_value(star.fact_sales, star.dim_customers)
    return models.customer_segments(clv, as_of, k)


def churn_propensity(spark, source_dir, as_of=SNAPSHOT_AS_OF):
    return models.churn_propensity(_star(spark, source_dir, as_of).fact_sales, as_of)


def sales_forecast_next_30_days(spark, source_dir):
    """Daily net sales for the 30 days after the last sale, with an 80% interval."""
    return models.forecast_daily(models.daily_series(_star(spark, source_dir).fact_sales), horizon=30)


def product_demand_forecast(spark, source_dir):
    return models.product_demand_forecast(_star(spark, source_dir).fact_sales)
