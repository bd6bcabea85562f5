"""Transforms: business rules on the staged tables.

Each function takes a staged DataFrame and returns the enriched table,
without lineage columns. Most can carry further columns of their input along (``kept``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.casts import strict_boolean
from shopledger.functions.dates import calendar_buckets, effective_date
from shopledger.functions.money import default_currency, line_revenue, order_net_revenue

IDENTIFIED = "identified"
ANONYMOUS = "anonymous"


def client_type(customer_id) -> F.Column:
    """'identified' when the row names a customer (who need not exist)."""
    return F.when(customer_id.isNotNull(), F.lit(IDENTIFIED)).otherwise(F.lit(ANONYMOUS))


def orders_enriched(staged: DataFrame, *kept: str) -> DataFrame:
    revenue_date = effective_date(F.col("order_created_at"), F.col("order_updated_at"))
    return staged.select(
        "order_id",
        "customer_id",
        client_type(F.col("customer_id")).alias("client_type"),
        *calendar_buckets(revenue_date, "revenue"),
        F.lower("order_status").alias("order_status"),
        default_currency(F.col("currency")).alias("currency"),
        "order_total",
        "shipping_amount",
        "discount_amount",
        order_net_revenue(F.col("order_total"), F.col("shipping_amount"), F.col("discount_amount")).alias("net_revenue"),
        *kept,
    )


def order_items_enriched(staged: DataFrame, *kept: str) -> DataFrame:
    return staged.select(
        "order_item_id",
        "order_id",
        "product_sku",
        "product_name",
        "quantity",
        "unit_price",
        "line_discount",
        line_revenue(F.col("quantity"), F.col("unit_price"), F.col("line_discount")).alias("revenue"),
        F.coalesce(F.col("quantity") < 0, F.lit(False)).alias("reversals"),
        *kept,
    )


def payments_enriched(staged: DataFrame, *kept: str) -> DataFrame:
    processed_date = effective_date(F.col("processed_at"), F.col("created_at"))
    return staged.select(
        "payment_id",
        "order_id",
        "attempt_number",
        F.lower("payment_provider").alias("payment_provider"),
        "payment_method",
        "payment_status",
        "amount",
        "currency",
        "created_at",
        "processed_at",
        *calendar_buckets(processed_date, "processed"),
        "failure_reason",
        *kept,
    )


def refunds_enriched(staged: DataFrame, *kept: str) -> DataFrame:
    return staged.select(
        "refund_id",
        "payment_id",
        "order_id",
        "refund_amount",
        "currency",
        "reason",
        *calendar_buckets(F.col("refunded_at").cast("date"), "refunded"),
        *kept,
    )


def customer_rows(staged: DataFrame, *kept: str) -> DataFrame:
    """Customer dimension rows: opt-in parsed strictly to a boolean."""
    return staged.select(
        "customer_id",
        "email",
        "full_name",
        "country",
        strict_boolean("marketing_opt_in").alias("marketing_opt_in"),
        *kept,
    )


def fx_rates_clean(staged: DataFrame, *kept: str) -> DataFrame:
    """Rates whose quote currency is not exactly 'USD' (a NULL quote is dropped)."""
    return staged.where(F.col("quote_currency") != "USD").select(
        "calendar_date", "base_currency", "quote_currency", "rate", *kept
    )


def clicks_enriched(staged: DataFrame) -> DataFrame:
    return staged.select(
        "click_id",
        "customer_id",
        "anonymous_id",
        client_type(F.col("customer_id")).alias("client_type"),
        "channel",
        "clicked_at",
        "campaign",
        "utm_source",
        "utm_medium",
    )
