"""Every job with a plain-SQL statement of its result, compared in DuckDB.

Runs over the small tables with odd rows (NULLs, repeated rows and keys)
and over the smallest scale.
"""

from __future__ import annotations

import pytest

from shopledger import jobs
from shopledger.plans import oracle
from tests.helpers import compare, duck

CASES = {
    "stage_orders": (jobs.stage_orders, oracle.STAGE_ORDERS_SQL),
    "stage_order_items": (jobs.stage_order_items, oracle.STAGE_ORDER_ITEMS_SQL),
    "stage_payments": (jobs.stage_payments, oracle.STAGE_PAYMENTS_SQL),
    "stage_refunds": (jobs.stage_refunds, oracle.STAGE_REFUNDS_SQL),
    "stage_customers": (jobs.stage_customers, oracle.STAGE_CUSTOMERS_SQL),
    "stage_fx_rates": (jobs.stage_fx_rates, oracle.STAGE_FX_RATES_SQL),
    "stage_marketing_clicks": (jobs.stage_marketing_clicks, oracle.STAGE_MARKETING_CLICKS_SQL),
    "orders_enriched": (jobs.orders_enriched, oracle.ORDERS_ENRICHED_SQL),
    "order_items_enriched": (jobs.order_items_enriched, oracle.ORDER_ITEMS_ENRICHED_SQL),
    "payments_enriched": (jobs.payments_enriched, oracle.PAYMENTS_ENRICHED_SQL),
    "refunds_enriched": (jobs.refunds_enriched, oracle.REFUNDS_ENRICHED_SQL),
    "customer_dimension": (jobs.customer_dimension, oracle.CUSTOMER_DIMENSION_SQL),
    "fx_rates_clean": (jobs.fx_rates_clean, oracle.FX_RATES_CLEAN_SQL),
    "clicks_enriched": (jobs.clicks_enriched, oracle.CLICKS_ENRICHED_SQL),
    "revenue_by_month": (jobs.revenue_by_month, oracle.REVENUE_BY_MONTH_SQL),
    "overall_metrics": (jobs.overall_metrics, oracle.OVERALL_METRICS_SQL),
    "metrics_by_time": (jobs.metrics_by_time, oracle.METRICS_BY_TIME_SQL),
    "metrics_by_dimension": (jobs.metrics_by_dimension, oracle.METRICS_BY_DIMENSION_SQL),
    "metrics_authorized_payments": (jobs.metrics_authorized_payments, oracle.METRICS_AUTHORIZED_PAYMENTS_SQL),
    "metrics_refunded_orders": (jobs.metrics_refunded_orders, oracle.METRICS_REFUNDED_ORDERS_SQL),
    "metrics_opted_in": (jobs.metrics_opted_in, oracle.METRICS_OPTED_IN_SQL),
    "fact_detail": (jobs.fact_detail, oracle.FACT_DETAIL_SQL),
    "quality_suite": (jobs.quality_suite, oracle.QUALITY_SUITE_SQL),
    "check_not_null": (jobs.check_not_null, oracle.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (jobs.check_accepted_values, oracle.CHECK_ACCEPTED_VALUES_SQL),
    "check_non_negative": (jobs.check_non_negative, oracle.CHECK_NON_NEGATIVE_SQL),
    "check_unique_raw": (jobs.check_unique_raw, oracle.CHECK_UNIQUE_RAW_SQL),
    "source_freshness": (jobs.source_freshness, oracle.SOURCE_FRESHNESS_SQL),
    "check_fx_coverage": (jobs.check_fx_coverage, oracle.CHECK_FX_COVERAGE_SQL),
    "check_orders_have_items": (jobs.check_orders_have_items, oracle.CHECK_ORDERS_HAVE_ITEMS_SQL),
    "check_refunds_within_paid": (jobs.check_refunds_within_paid, oracle.CHECK_REFUNDS_WITHIN_PAID_SQL),
    "check_orphan_keys": (jobs.check_orphan_keys, oracle.CHECK_ORPHAN_KEYS_SQL),
    "duplicate_profile": (jobs.duplicate_profile, oracle.DUPLICATE_PROFILE_SQL),
    "strict_cast_rejects": (jobs.strict_cast_rejects, oracle.STRICT_CAST_REJECTS_SQL),
    "line_revenue_by_product_month": (jobs.line_revenue_by_product_month, oracle.LINE_REVENUE_BY_PRODUCT_MONTH_SQL),
    "top_products_by_month": (jobs.top_products_by_month, oracle.TOP_PRODUCTS_BY_MONTH_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, oracle.CUSTOMER_LIFETIME_VALUE_SQL),
    "customer_cohorts": (jobs.customer_cohorts, oracle.CUSTOMER_COHORTS_SQL),
    "payment_outcomes_by_provider": (jobs.payment_outcomes_by_provider, oracle.PAYMENT_OUTCOMES_BY_PROVIDER_SQL),
    "refunds_by_reason_month": (jobs.refunds_by_reason_month, oracle.REFUNDS_BY_REASON_MONTH_SQL),
    "fx_rate_gaps": (jobs.fx_rate_gaps, oracle.FX_RATE_GAPS_SQL),
    "revenue_month_to_date": (jobs.revenue_month_to_date, oracle.REVENUE_MONTH_TO_DATE_SQL),
    "revenue_count_once": (jobs.revenue_count_once, oracle.REVENUE_COUNT_ONCE_SQL),
    "daily_click_counts": (jobs.daily_click_counts, oracle.DAILY_CLICK_COUNTS_SQL),
    "click_sessions": (jobs.click_sessions, oracle.CLICK_SESSIONS_SQL),
    "click_attribution_last_touch": (jobs.click_attribution_last_touch, oracle.CLICK_ATTRIBUTION_LAST_TOUCH_SQL),
    "land_orders": (jobs.land_orders, oracle.LAND_ORDERS_SQL),
    "land_marketing_clicks": (jobs.land_marketing_clicks, oracle.LAND_MARKETING_CLICKS_SQL),
    "ingest_feeds": (jobs.ingest_feeds, oracle.INGEST_FEEDS_SQL),
    "reconcile_row_counts": (jobs.reconcile_row_counts, oracle.RECONCILE_ROW_COUNTS_SQL),
    "revenue_mart": (jobs.revenue_mart, oracle.REVENUE_MART_SQL),
    "customer_dimension_incremental": (jobs.customer_dimension_incremental, oracle.CUSTOMER_DIMENSION_INCREMENTAL_SQL),
    "payment_retry_recovery": (jobs.payment_retry_recovery, oracle.PAYMENT_RETRY_RECOVERY_SQL),
    "campaign_revenue_last_touch": (jobs.campaign_revenue_last_touch, oracle.CAMPAIGN_REVENUE_LAST_TOUCH_SQL),
    "identity_stitching": (jobs.identity_stitching, oracle.IDENTITY_STITCHING_SQL),
    "ask_stored_mart": (jobs.ask_stored_mart, oracle.ASK_STORED_MART_SQL),
    "mart_coverage": (jobs.mart_coverage, oracle.MART_COVERAGE_SQL),
    "products_bought_together": (jobs.products_bought_together, oracle.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "revenue_at_complete_rates": (jobs.revenue_at_complete_rates, oracle.REVENUE_AT_COMPLETE_RATES_SQL),
    "revenue_restatements": (jobs.revenue_restatements, oracle.REVENUE_RESTATEMENTS_SQL),
    "order_settlement": (jobs.order_settlement, oracle.ORDER_SETTLEMENT_SQL),
    "customer_history": (jobs.customer_history, oracle.CUSTOMER_HISTORY_SQL),
    "star_schema": (jobs.star_schema, oracle.STAR_SCHEMA_SQL),
    "visitor_conversion_funnel": (jobs.visitor_conversion_funnel, oracle.VISITOR_CONVERSION_FUNNEL_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def scale(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    root, con = scale
    job, sql = CASES[name]
    compare(job(spark, root), con, sql)
