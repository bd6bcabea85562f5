"""Data-quality jobs: column checks, reconciliation, freshness and business rules."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.feeds import FEEDS, LOADED_AT
from shopledger.functions.casts import is_ok
from shopledger.functions.money import BASE_CURRENCY
from shopledger.operators.checks import Check, check_report, offending_values
from shopledger.operators.dedup import keep_greatest_hash
from shopledger.plans.mart import convert_to_usd
from shopledger.plans.warehouse import Warehouse

# The column checks on the staged tables: 6 unique, 32 not-null,
# 5 accepted-values and 6 not-below-zero checks.
UNIQUE_COLUMNS = {
    "orders": "order_id", "order_items": "order_item_id", "payments": "payment_id",
    "refunds": "refund_id", "customers": "customer_id", "marketing_clicks": "click_id",
}
NOT_NULL_COLUMNS = {
    "orders": ("order_id", "order_status", "order_total", "shipping_amount"),
    "order_items": ("order_item_id", "order_id", "product_name", "unit_price"),
    "payments": ("payment_id", "order_id", "payment_provider", "payment_method",
                 "payment_status", "amount", "currency"),
    "refunds": ("refund_id", "order_id", "refund_amount", "currency", "reason"),
    "customers": ("customer_id", "full_name", "country"),
    "fx_rates": ("calendar_date", "base_currency", "quote_currency", "rate", "source"),
    "marketing_clicks": ("click_id", "clicked_at", "utm_source", "utm_medium"),
}
ACCEPTED_VALUES = {
    ("payments", "payment_status"): ("authorized", "captured", "failed", "refunded", "partially_refunded"),
    ("refunds", "reason"): ("customer_request", "duplicate", "fraud"),
    ("fx_rates", "base_currency"): ("USD",),
    ("fx_rates", "source"): ("ecb", "internal"),
    ("marketing_clicks", "utm_source"): ("facebook", "newsletter", "google", "tiktok"),
}
NON_NEGATIVE_COLUMNS = (
    ("orders", "order_total"), ("orders", "shipping_amount"), ("order_items", "unit_price"),
    ("payments", "amount"), ("refunds", "refund_amount"), ("fx_rates", "rate"),
)

STAGED_CHECKS: tuple[Check, ...] = (
    tuple(Check(t, c, "unique") for t, c in UNIQUE_COLUMNS.items())
    + tuple(Check(t, c, "not_null") for t, cols in NOT_NULL_COLUMNS.items() for c in cols)
    + tuple(Check(t, c, "accepted_values", v) for (t, c), v in ACCEPTED_VALUES.items())
    + tuple(Check(t, c, "non_negative") for t, c in NON_NEGATIVE_COLUMNS)
)

# Checks on the transform tables and the mart, beyond staging.
DOWNSTREAM_CHECKS: tuple[Check, ...] = (
    Check("orders_enriched", "order_id", "unique"),
    Check("orders_enriched", "order_id", "not_null"),
    Check("orders_enriched", "revenue_date", "not_null"),
    Check("orders_enriched", "currency", "not_null"),
    Check("orders_enriched", "client_type", "accepted_values", ("identified", "anonymous")),
    Check("orders_enriched", "order_status", "accepted_values",
          ("completed", "shipped", "cancelled", "processing", "returned")),
    Check("orders_enriched", "net_revenue", "non_negative"),
    Check("order_items_enriched", "order_item_id", "unique"),
    Check("order_items_enriched", "order_id", "not_null"),
    Check("order_items_enriched", "quantity", "not_null"),
    Check("order_items_enriched", "revenue", "not_null"),
    Check("payments_enriched", "payment_id", "unique"),
    Check("payments_enriched", "processed_date", "not_null"),
    Check("payments_enriched", "payment_provider", "accepted_values", ("stripe", "adyen", "paypal", "klarna")),
    Check("refunds_enriched", "refund_id", "unique"),
    Check("refunds_enriched", "refunded_date", "not_null"),
    Check("customer_dimension", "customer_id", "unique"),
    Check("customer_dimension", "marketing_opt_in", "not_null"),
    Check("fx_rates_clean", "rate", "not_null"),
    Check("fx_rates_clean", "rate", "non_negative"),
    Check("clicks_enriched", "click_id", "unique"),
    Check("clicks_enriched", "client_type", "accepted_values", ("identified", "anonymous")),
    Check("revenue_mart", "order_id", "not_null"),
    Check("revenue_mart", "revenue_date", "not_null"),
    Check("revenue_mart", "normalised_revenue", "not_null"),
    Check("revenue_mart", "normalised_payment_amount", "not_null"),
    Check("revenue_mart", "net_revenue", "non_negative"),
    Check("revenue_mart", "normalised_revenue", "non_negative"),
)


def staged_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.staged(name) for name in FEEDS}


def quality_suite(wh: Warehouse) -> DataFrame:
    """All 49 column checks on the staged tables, one row each."""
    return check_report(staged_tables(wh), STAGED_CHECKS)


def check_not_null(wh: Warehouse) -> DataFrame:
    checks = [c for c in STAGED_CHECKS if c.kind == "not_null"]
    return check_report(staged_tables(wh), checks).drop("check")


def check_non_negative(wh: Warehouse) -> DataFrame:
    checks = [c for c in STAGED_CHECKS if c.kind == "non_negative"]
    return check_report(staged_tables(wh), checks).drop("check")


def check_accepted_values(wh: Warehouse) -> DataFrame:
    checks = [c for c in STAGED_CHECKS if c.kind == "accepted_values"]
    return offending_values(staged_tables(wh), checks)


def check_downstream_models(wh: Warehouse) -> DataFrame:
    """Staged checks plus checks on the transform tables and the mart."""
    tables = staged_tables(wh) | {
        "orders_enriched": wh.orders,
        "order_items_enriched": wh.order_items,
        "payments_enriched": wh.payments,
        "refunds_enriched": wh.refunds,
        "customer_dimension": wh.customers,
        "fx_rates_clean": wh.fx_rates,
        "clicks_enriched": wh.clicks,
        "revenue_mart": wh.mart,
    }
    return check_report(tables, STAGED_CHECKS + DOWNSTREAM_CHECKS)


def check_unique_raw(wh: Warehouse) -> DataFrame:
    """Key values on more than one landed raw row, per feed (exchange rates have no key)."""
    parts = []
    for feed, key in UNIQUE_COLUMNS.items():
        parts.append(
            wh.landed(feed).where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).count()
            .where(F.col("count") > 1)
            .select(F.lit(feed).alias("table"), "key_value", F.col("count").alias("occurrences"))
        )
    return reduce(DataFrame.unionByName, parts)


def source_freshness(
    wh: Warehouse,
    as_of: dt.datetime,
    warn_after: dt.timedelta = dt.timedelta(hours=48),
    error_after: dt.timedelta = dt.timedelta(hours=72),
) -> DataFrame:
    """Age of each raw table's newest load: pass, warn or error (empty is an error)."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    parts = []
    for feed in FEEDS:
        newest = wh.landed(feed).agg(F.max(LOADED_AT).alias("newest_loaded_at"))
        parts.append(newest.select(F.lit(feed).alias("table"), "newest_loaded_at"))
    out = reduce(DataFrame.unionByName, parts)
    age = F.timestamp_diff("SECOND", F.col("newest_loaded_at"), as_of_col)
    return out.select(
        "table",
        "newest_loaded_at",
        age.cast("long").alias("age_seconds"),
        F.when(F.col("newest_loaded_at").isNull() | (age > int(error_after.total_seconds())), "error")
        .when(age > int(warn_after.total_seconds()), "warn")
        .otherwise("pass")
        .alias("status"),
    )


def check_fx_coverage(wh: Warehouse) -> DataFrame:
    """Non-USD payments with no USD-based rate on their processed date."""
    p = wh.payments.where(F.col("currency").isNotNull() & (F.col("currency") != BASE_CURRENCY))
    rates = wh.usd_rates
    missing = p.join(
        rates,
        (F.col("processed_date") == F.col("rate_date")) & (F.col("currency") == F.col("rate_currency")),
        "left_anti",
    )
    return missing.select("payment_id", "order_id", "currency", "processed_date")


def check_orders_have_items(wh: Warehouse) -> DataFrame:
    """Completed or shipped orders with no order line."""
    o = wh.orders.where(F.col("order_status").isin("completed", "shipped"))
    lines = wh.order_items.select("order_id").where(F.col("order_id").isNotNull())
    return o.join(lines, "order_id", "left_anti").select("order_id", "order_status")


def check_refunds_within_paid(wh: Warehouse) -> DataFrame:
    """Orders refunded more than was paid in US dollars, or whose amounts cannot be converted.

    Payments that did not fail count as paid; refunds that name no order are
    left out. Both sides are summed per order before they meet, so the join
    is one row per order.
    """
    rates = wh.usd_rates
    paid = convert_to_usd(
        wh.payments.where(~F.col("payment_status").eqNullSafe("failed")),
        "amount", "currency", "processed_date", "usd", rates,
    ).groupBy("order_id").agg(
        F.sum("usd").alias("paid_usd"), F.count_if(F.col("usd").isNull()).alias("paid_unknown")
    )
    refunded = convert_to_usd(
        wh.refunds.where(F.col("order_id").isNotNull()), "refund_amount", "currency", "refunded_date", "usd", rates
    ).groupBy("order_id").agg(
        F.sum("usd").alias("refunded_usd"), F.count_if(F.col("usd").isNull()).alias("refund_unknown")
    )
    both = refunded.join(paid, "order_id", "left")
    status = (
        F.when((F.col("refund_unknown") > 0) | (F.coalesce(F.col("paid_unknown"), F.lit(0)) > 0), "undetermined")
        .when(F.col("refunded_usd") > F.coalesce(F.col("paid_usd"), F.lit(0.0)), "over")
    )
    return both.select(
        "order_id",
        F.coalesce(F.col("paid_usd"), F.lit(0.0)).alias("paid_usd"),
        "refunded_usd",
        status.alias("status"),
    ).where(F.col("status").isNotNull())


# Child references and the parent key each must find.
RELATIONS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("refunds", "order_id", "orders", "order_id"),
    ("refunds", "payment_id", "payments", "payment_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("marketing_clicks", "customer_id", "customers", "customer_id"),
)


def check_orphan_keys(wh: Warehouse) -> DataFrame:
    """Child rows whose reference finds no parent key, per relation.

    References are counted per distinct value first, so a hot reference is one
    row before the anti join and one key never floods a task.
    """
    parts = []
    for child, ref, parent, key in RELATIONS:
        refs = wh.staged(child).where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("ref")).count()
        keys = (
            wh.staged(parent).select(F.col(key).alias("ref")).where(F.col("ref").isNotNull())
            .distinct().withColumn("found", F.lit(True))
        )
        matched = refs.join(keys, "ref", "left")
        lost = F.col("found").isNull()
        parts.append(matched.agg(
            F.lit(f"{child}.{ref}").alias("relation"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(lost, F.col("count"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(lost).cast("long").alias("orphan_values"),
        ))
    return reduce(DataFrame.unionByName, parts)


def duplicate_profile(wh: Warehouse) -> DataFrame:
    """Repetition in each landed raw feed, to size the dedup step.

    Rows collapse first to distinct (key, data) combinations with their
    counts, then to keys with their versions, then to one row per feed; each
    level is an aggregation with a map-side partial step.
    """
    parts = []
    for name, feed in FEEDS.items():
        combos = wh.landed(name).groupBy(*feed.columns).count()
        per_key = combos.groupBy(feed.key).agg(
            F.sum("count").alias("n"), F.count("*").alias("versions")
        )
        parts.append(per_key.agg(
            F.lit(name).alias("table"),
            F.sum("n").cast("long").alias("rows"),
            F.count("*").cast("long").alias("distinct_keys"),
            F.count_if(F.col("n") > 1).cast("long").alias("keys_repeated"),
            F.count_if(F.col("versions") > 1).cast("long").alias("keys_conflicting"),
            (F.sum("n") - F.sum("versions")).cast("long").alias("redundant_rows"),
        ))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows", "distinct_keys", "keys_repeated", "keys_conflicting", "redundant_rows")],
    )


# Fields cast strictly when staging, with the rule each must pass.
STRICT_FIELDS = {
    "orders": (("order_created_at", "timestamp"), ("order_total", "double"),
               ("shipping_amount", "double"), ("discount_amount", "double")),
    "order_items": (("quantity", "whole"), ("unit_price", "double"), ("line_discount", "double")),
    "payments": (("attempt_number", "whole"), ("amount", "double"), ("processed_at", "timestamp")),
    "refunds": (("refund_amount", "double"),),
    "customers": (("created_at", "timestamp"), ("marketing_opt_in", "boolean")),
    "fx_rates": (("date", "date"), ("rate", "double")),
    "marketing_clicks": (("clicked_at", "timestamp"),),
}


def strict_cast_rejects(wh: Warehouse) -> DataFrame:
    """Kept (deduplicated, not yet cast) values that a strict cast would reject."""
    parts = []
    for feed, fields in STRICT_FIELDS.items():
        key = FEEDS[feed].key
        kept = keep_greatest_hash(wh.landed(feed), [key])
        pairs = [
            F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw_value"),
                     (F.col(col).isNotNull() & ~F.coalesce(is_ok(col, rule), F.lit(False))).alias("bad"))
            for col, rule in fields
        ]
        parts.append(
            kept.select(F.col(key).alias("key_value"), F.explode(F.array(*pairs)).alias("p"))
            .where("p.bad")
            .select(F.lit(feed).alias("feed"), "key_value", "p.column_name", "p.raw_value")
        )
    return reduce(DataFrame.unionByName, parts)
