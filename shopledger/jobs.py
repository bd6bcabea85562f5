"""Ready-to-run jobs over a folder of delivered feed tables.

Each job takes a Spark session and the folder holding ``raw_<feed>.parquet``
tables and returns a DataFrame. Jobs that store tables write them under the
session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.feeds import FEEDS
from shopledger.plans import build, closings, demand, estimates, marketing, models, quality, refresh, reports, star
from shopledger.plans import contribution as channels
from shopledger.plans import customer_history as history
from shopledger.plans.dimension import maintain_customer_dimension
from shopledger.plans.repurchase import repurchase_model as score_repurchase
from shopledger.session import run_dir, settled, work_dir
from shopledger.sources import landing
from shopledger.sources.commits import replace_table
from shopledger.sources.landing import land_feed, read_raw_table
from shopledger.sources.preview import preview_feed
from shopledger.sources.raw import land_rows, read_feed
from shopledger.plans import metrics as mx
from shopledger.plans.warehouse import Warehouse


# --- staging -----------------------------------------------------------------

def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged("orders")


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged("order_items")


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged("payments")


def stage_refunds(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged("refunds")


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged("customers")


def stage_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged("fx_rates")


def stage_marketing_clicks(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged("marketing_clicks")


# --- transforms --------------------------------------------------------------

def _stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to its place in the work folder, in place of its previous version, and return it as stored."""
    return replace_table(table, f"{work_dir(table.sparkSession)}/shopledger/tables/{name}")


def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _stored(Warehouse(spark, root).orders, "orders_enriched")


def order_items_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _stored(Warehouse(spark, root).order_items, "order_items_enriched")


def payments_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _stored(Warehouse(spark, root).payments, "payments_enriched")


def refunds_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _stored(Warehouse(spark, root).refunds, "refunds_enriched")


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _stored(Warehouse(spark, root).customers, "customer_dimension")


def fx_rates_clean(spark: SparkSession, root: str) -> DataFrame:
    return _stored(Warehouse(spark, root).fx_rates, "fx_rates_clean")


def clicks_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _stored(Warehouse(spark, root).clicks, "clicks_enriched")


# --- mart and metrics ----------------------------------------------------------

def revenue_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    """The revenue mart as a lazy DataFrame, without storing anything."""
    return Warehouse(spark, root).mart


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """USD revenue, USD refunds and order count per revenue month."""
    mart = Warehouse(spark, root).mart
    return mx.metric_table(mart, ["revenue_month"], ["total_revenue_usd", "total_refunds_usd", "order_count"])


def overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mx.metric_table(Warehouse(spark, root).mart)


def metrics_by_time(spark: SparkSession, root: str) -> DataFrame:
    return mx.metrics_by_time(Warehouse(spark, root).mart)


def metrics_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return mx.metrics_by_dimension(Warehouse(spark, root).mart)


def _filtered_by_month(spark: SparkSession, root: str, filter_name: str) -> DataFrame:
    mart = Warehouse(spark, root).mart.where(mx.filter_predicate(filter_name))
    return mx.metric_table(mart, ["revenue_month"])


def metrics_authorized_payments(spark: SparkSession, root: str) -> DataFrame:
    return _filtered_by_month(spark, root, "successful_payments_only")


def metrics_refunded_orders(spark: SparkSession, root: str) -> DataFrame:
    return _filtered_by_month(spark, root, "orders_with_refunds")


def metrics_opted_in(spark: SparkSession, root: str) -> DataFrame:
    return _filtered_by_month(spark, root, "marketing_opted_in")


def fact_detail(spark: SparkSession, root: str) -> DataFrame:
    mart = Warehouse(spark, root).mart
    return mx.fact_detail(
        mart, ["revenue_date", "order_id", "product_id", "payment_provider", "payment_status", "refund_reason"]
    )


def metric_query(spark: SparkSession, root: str) -> DataFrame:
    """Example question in business words: net revenue and orders by provider
    and month of payment, over authorized payments."""
    return mx.metric_query(
        Warehouse(spark, root).mart,
        metrics=["net revenue", "orders", "total paid"],
        by=["provider", "month of payment"],
        filters=["authorized payments"],
    )


#: Questions of the business, in its own words.
QUESTIONS = (
    {"metrics": ["number of orders", "total revenue"], "by": ["region", "revenue_quarter"]},
    {"metrics": ["net revenue"], "by": ["sku", "refund cause"], "filters": ["refunded orders"]},
    {"metrics": ["total paid"], "by": ["payment processor", "month of payment"], "filters": ["authorized payments"]},
    {"metrics": ["unique customers"], "by": ["order state", "currency"], "filters": ["refunded orders", "opted in customers"]},
)


def ask_stored_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store the revenue mart once and answer all ``QUESTIONS`` from the stored table alone."""
    return mx.answers(_stored(Warehouse(spark, root).mart, "revenue_mart"), QUESTIONS)


# --- quality -----------------------------------------------------------------

# Reference time for freshness ratings of the delivered tables.
FRESHNESS_AS_OF = dt.datetime(2025, 3, 5)


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_suite(Warehouse(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(Warehouse(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(Warehouse(spark, root))


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_non_negative(Warehouse(spark, root))


def check_unique_raw(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_raw(Warehouse(spark, root))


def check_downstream_models(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_downstream_models(Warehouse(spark, root))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_freshness(Warehouse(spark, root), FRESHNESS_AS_OF)


def check_fx_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_fx_coverage(Warehouse(spark, root))


def check_orders_have_items(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_orders_have_items(Warehouse(spark, root))


def check_refunds_within_paid(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_refunds_within_paid(Warehouse(spark, root))


def check_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_orphan_keys(Warehouse(spark, root))


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_profile(Warehouse(spark, root))


# --- reports -----------------------------------------------------------------

def line_revenue_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.line_revenue_by_product_month(Warehouse(spark, root))


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_by_month(Warehouse(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_lifetime_value(Warehouse(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_cohorts(Warehouse(spark, root))


def payment_outcomes_by_provider(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_outcomes_by_provider(Warehouse(spark, root))


def refunds_by_reason_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.refunds_by_reason_month(Warehouse(spark, root))


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.fx_rate_gaps(Warehouse(spark, root))


def revenue_month_to_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_month_to_date(Warehouse(spark, root))


def revenue_count_once(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_count_once(Warehouse(spark, root))


def mart_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue that the mart counts, leaves out or cannot convert, with the reason."""
    return reports.mart_coverage(Warehouse(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the same orders, and how much more often than by chance."""
    return reports.products_bought_together(Warehouse(spark, root))


def revenue_at_complete_rates(spark: SparkSession, root: str) -> DataFrame:
    """Revenue in US dollars with the last known rate carried over days without one."""
    return reports.revenue_at_complete_rates(Warehouse(spark, root))


# --- marketing -----------------------------------------------------------------

def daily_click_counts(spark: SparkSession, root: str) -> DataFrame:
    return marketing.daily_click_counts(Warehouse(spark, root))


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    return marketing.click_sessions(Warehouse(spark, root))


def click_attribution_last_touch(spark: SparkSession, root: str) -> DataFrame:
    return marketing.click_attribution_last_touch(Warehouse(spark, root))


def identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    return marketing.identity_stitching(Warehouse(spark, root))


# --- estimates -----------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_month(Warehouse(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(Warehouse(spark, root))


def approx_distinct_visitors_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_visitors_by_campaign(Warehouse(spark, root))


# --- loading, building and maintaining ---------------------------------------------

def _land(spark: SparkSession, root: str, feed: str) -> DataFrame:
    path = f"{run_dir(spark, 'land_' + feed)}/raw/{feed}"
    land_feed(spark, read_feed(spark, root, feed), feed, path)
    return read_raw_table(spark, feed, path)


def land_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land the orders feed into a new raw table and return its rows."""
    return _land(spark, root, "orders")


def land_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _land(spark, root, "order_items")


def land_payments(spark: SparkSession, root: str) -> DataFrame:
    return _land(spark, root, "payments")


def land_refunds(spark: SparkSession, root: str) -> DataFrame:
    return _land(spark, root, "refunds")


def land_customers(spark: SparkSession, root: str) -> DataFrame:
    return _land(spark, root, "customers")


def land_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return _land(spark, root, "fx_rates")


def land_marketing_clicks(spark: SparkSession, root: str) -> DataFrame:
    return _land(spark, root, "marketing_clicks")


def ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Load all seven feeds into new raw tables and report the reconciliation."""
    delivered = {name: read_feed(spark, root, name) for name in FEEDS}
    return landing.ingest_feeds(spark, delivered, f"{run_dir(spark, 'ingest')}/raw")


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load all feeds, then compare delivered rows with raw table rows."""
    raw_root = f"{run_dir(spark, 'reconcile')}/raw"
    delivered = {name: read_feed(spark, root, name) for name in FEEDS}
    build.in_parallel(lambda name: land_feed(spark, delivered[name], name, f"{raw_root}/{name}"), list(delivered))
    raw = {name: read_raw_table(spark, name, f"{raw_root}/{name}") for name in delivered}
    return landing.reconcile_row_counts({f"raw_{n}": d for n, d in delivered.items()},
                                        {f"raw_{n}": r for n, r in raw.items()})


def source_preview(spark: SparkSession, root: str) -> DataFrame:
    """Columns, inferred types and the first five rows of every feed, null tokens as NULL."""
    parts = [preview_feed(land_rows(read_feed(spark, root, name), feed), feed) for name, feed in FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


def revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse into a new folder and return the stored mart.

    The delivered tables fail some column checks, so the gate reports
    instead of blocking; ``build_warehouse`` blocks by default.
    """
    result = build.build_warehouse(spark, root, run_dir(spark, "build"), gate="report")
    return build.read_mart(spark, result.mart_path)


def customer_dimension_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the customer dimension by upsert over the load days of the feed."""
    landed = Warehouse(spark, root).landed("customers")
    return maintain_customer_dimension(spark, landed, f"{run_dir(spark, 'customers')}/dimension")


def strict_cast_rejects(spark: SparkSession, root: str) -> DataFrame:
    """List values a strict cast would reject and store them in a quarantine table."""
    path = f"{run_dir(spark, 'quarantine')}/strict_cast_rejects"
    quality.strict_cast_rejects(Warehouse(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


# --- learned scores --------------------------------------------------------------

def payment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every payment attempt with its learned failure risk."""
    return models.payment_failure_model(Warehouse(spark, root)).rows


def refund_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every refund with its learned fraud risk."""
    return models.refund_fraud_model(Warehouse(spark, root)).rows


# --- further analyses ----------------------------------------------------------------

def payment_retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Failed first payment attempts per provider and month, and how many were recovered."""
    return reports.payment_retry_recovery(Warehouse(spark, root))


def campaign_revenue_last_touch(spark: SparkSession, root: str) -> DataFrame:
    """Identified orders' US-dollar net revenue per last-touch campaign, channel and source."""
    return marketing.campaign_revenue_last_touch(Warehouse(spark, root))


def visitor_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per click month: visitors, those linked to a customer, and those whose group ordered within 30 days."""
    return marketing.visitor_conversion_funnel(Warehouse(spark, root))


def revenue_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep a stored mart up to date through every month of loads; what each refresh changed, by revenue month."""
    landed = Warehouse(spark, root).landed
    raw = dict(zip(refresh.MART_FEEDS, build.in_parallel(lambda f: settled(landed(f), "refresh"), refresh.MART_FEEDS)))
    return refresh.refresh_by_month(refresh.mart_table(spark, f"{run_dir(spark, 'refresh')}/mart"), raw)


#: First and last month that the books are closed for.
CLOSINGS = (dt.date(2023, 1, 1), dt.date(2025, 3, 1))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue at every month-end closing, and its change since the closing before."""
    wh = Warehouse(spark, root)
    return closings.revenue_restatements(wh.landed("orders"), wh.landed("fx_rates"), *CLOSINGS)


#: The date that repurchases are predicted for, and the one they are learned at.
REPURCHASE_CUTOFFS = (dt.datetime(2024, 10, 1), dt.datetime(2024, 7, 3))


def repurchase_model(spark: SparkSession, root: str) -> DataFrame:
    """How likely each customer is to order again within 90 days."""
    wh = Warehouse(spark, root)
    orders = wh.staged("orders").select("customer_id", F.col("order_created_at").alias("at"))
    clicks = wh.staged("marketing_clicks").select("customer_id", F.col("clicked_at").alias("at"))
    return score_repurchase(orders, clicks, *REPURCHASE_CUTOFFS)


def order_settlement(spark: SparkSession, root: str) -> DataFrame:
    """What each order is due and was paid: unpaid, underpaid, paid or overpaid."""
    return reports.order_settlement(Warehouse(spark, root))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's details with its period of validity, as stored."""
    return _stored(history.customer_history(Warehouse(spark, root).landed("customers")), "customer_history")


def star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store fact and dimension tables and return all facts, each once, in US dollars."""
    stored = star.build_star_schema(Warehouse(spark, root), f"{run_dir(spark, 'star')}/tables")
    return stored.all_facts().drop("currency")


def channel_contribution(spark: SparkSession, root: str) -> DataFrame:
    """The part of orders that would be lost without each marketing channel."""
    wh = Warehouse(spark, root)
    clicks = wh.clicks.select("customer_id", F.col("clicked_at").alias("at"), "click_id", "channel")
    return channels.channel_contribution(clicks, wh.staged("orders").select("customer_id", F.col("order_created_at").alias("at")))


#: The first month that demand is forecast for.
FORECAST_FROM = dt.date(2024, 10, 1)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product per month of the coming quarter: ordered and forecast."""
    wh = Warehouse(spark, root)
    orders = wh.staged("orders").select("order_id", F.col("order_created_at").alias("at"))
    return demand.demand_forecast(wh.order_items.join(orders, "order_id").select("product_sku", "at", "quantity"), FORECAST_FROM)
