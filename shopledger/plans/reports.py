"""Business reports beyond the mart: line revenue, customers, payments, refunds, rates.

These count each order, line, payment or refund once, which the fanned-out
mart cannot. Conversions to US dollars use the mart's rule and rate lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.plans.mart import convert_to_usd
from shopledger.plans.rates import convert_at_carried_rates
from shopledger.plans.warehouse import Warehouse

# Currencies traded against US dollars, and the business period, for rate gaps.
TRADED_CURRENCIES = ("EUR", "AED", "GBP")
BUSINESS_START = dt.date(2023, 1, 1)
BUSINESS_END = dt.date(2024, 12, 31)


def line_revenue_by_product_month(wh: Warehouse) -> DataFrame:
    """True line revenue in US dollars per product and revenue month.

    Each line converts with its order's currency and revenue date. Lines join
    orders on ``order_id``; lines of unknown orders are left out. A line that
    matches several rates counts once and adds each conversion.
    """
    orders = wh.orders.select("order_id", "currency", "revenue_date", "revenue_month")
    lines = wh.order_items.select("order_item_id", "order_id", "product_sku", "quantity", "revenue").join(orders, "order_id")
    lines = convert_to_usd(lines, "revenue", "currency", "revenue_date", "revenue_usd", wh.usd_rates)
    lines = lines.groupBy("order_item_id", "product_sku", "revenue_month", "quantity").agg(
        F.sum("revenue_usd").alias("revenue_usd"))
    return lines.groupBy("product_sku", "revenue_month").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )


def top_products_by_month(wh: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` products by US-dollar line revenue in each revenue month."""
    lines = line_revenue_by_product_month(wh).where(F.col("revenue_month").isNotNull())
    w = Window.partitionBy("revenue_month").orderBy(F.desc_nulls_last("revenue_usd"), F.asc("product_sku"))
    ranked = lines.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("revenue_month", "rank", "product_sku", "revenue_usd")


def _orders_usd(wh: Warehouse) -> DataFrame:
    return convert_to_usd(wh.orders, "net_revenue", "currency", "revenue_date", "net_revenue_usd", wh.usd_rates)


def customer_lifetime_value(wh: Warehouse) -> DataFrame:
    """Orders, dates and US-dollar revenue per customer; an order that matches several rates counts once."""
    converted = _orders_usd(wh).where(F.col("customer_id").isNotNull())
    orders = converted.groupBy("order_id", "customer_id", "revenue_date").agg(
        F.sum("net_revenue_usd").alias("net_revenue_usd"))
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.min("revenue_date").alias("first_revenue_date"),
        F.max("revenue_date").alias("last_revenue_date"),
        F.sum("net_revenue_usd").alias("net_revenue_usd"),
        F.count_if(F.col("net_revenue_usd").isNull()).alias("unconverted_orders"),
    )


def customer_cohorts(wh: Warehouse) -> DataFrame:
    """Customers by month of first order, and how many order in each later month.

    Orders reduce to distinct (customer, month) pairs before anything else,
    so a frequent customer is one row per month.
    """
    active = (
        wh.orders.where(F.col("customer_id").isNotNull() & F.col("revenue_month").isNotNull())
        .select("customer_id", "revenue_month").distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("revenue_month").alias("cohort_month"))
    cohort_size = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    activity = active.join(first, "customer_id").select(
        "cohort_month",
        F.months_between("revenue_month", "cohort_month").cast("int").alias("months_since"),
        "customer_id",
    )
    counts = activity.groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_customers"))
    return counts.join(cohort_size, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers"
    )


def payment_outcomes_by_provider(wh: Warehouse) -> DataFrame:
    out = wh.payments.groupBy("payment_provider", "processed_month", "attempt_number").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("payment_status") == "failed").alias("failures"),
        F.count_if(F.col("payment_status").isin("authorized", "captured")).alias("successes"),
    )
    return out.withColumn("success_rate", F.col("successes") / F.col("attempts"))


def refunds_by_reason_month(wh: Warehouse) -> DataFrame:
    """Refunds and refunded US dollars; a refund that matches several rates counts once."""
    r = convert_to_usd(wh.refunds, "refund_amount", "currency", "refunded_date", "refund_usd", wh.usd_rates)
    r = r.groupBy("refund_id", "refunded_month", "reason").agg(F.sum("refund_usd").alias("refund_usd"))
    return r.groupBy("refunded_month", "reason").agg(
        F.count("*").alias("refunds"),
        F.sum("refund_usd").alias("refunded_usd"),
        F.count_if(F.col("refund_usd").isNull()).alias("unconverted"),
    )


def fx_rate_gaps(
    wh: Warehouse,
    currencies: tuple[str, ...] = TRADED_CURRENCIES,
    start: dt.date = BUSINESS_START,
    end: dt.date = BUSINESS_END,
) -> DataFrame:
    """Days of the business period on which a traded currency has no usable USD rate."""
    spark = wh.spark
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    grid = days.select(
        "calendar_date", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("quote_currency")
    )
    usable = wh.usd_rates.where(F.col("rate") != 0).select(
        F.col("rate_date").alias("calendar_date"), F.col("rate_currency").alias("quote_currency")
    )
    return grid.join(usable, ["calendar_date", "quote_currency"], "left_anti")


def revenue_month_to_date(wh: Warehouse) -> DataFrame:
    """Daily US-dollar net revenue with a month-to-date running total.

    Orders reduce to one row per day first; the running total is a window
    over days within a month, so no partition holds more than 31 rows.
    """
    daily = (
        _orders_usd(wh).where(F.col("revenue_date").isNotNull())
        .groupBy("revenue_date").agg(F.sum("net_revenue_usd").alias("revenue_usd"))
    )
    w = (
        Window.partitionBy(F.trunc("revenue_date", "month")).orderBy("revenue_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(
        "month_to_date_usd", F.sum(F.coalesce(F.col("revenue_usd"), F.lit(0.0))).over(w)
    )


def revenue_count_once(wh: Warehouse) -> DataFrame:
    """Monthly US-dollar metrics counting each order, qualifying payment and refund once.

    Entities are those that reach the mart: orders with at least one line and
    one qualifying payment; their qualifying payments; their refunds. Each side
    is summed per order before the orders meet, so there is no fan-out.
    """
    rates = wh.usd_rates
    orders = wh.orders.select("order_id", "customer_id", "revenue_date", "revenue_month", "net_revenue", "currency")
    with_lines = orders.join(wh.order_items.select("order_id").distinct(), "order_id", "left_semi")
    pays = wh.payments.select(
        F.col("order_id").alias("p_order"), "amount", F.col("currency").alias("p_currency"), "processed_date"
    )
    qualifying = pays.join(
        with_lines.select(F.col("order_id").alias("q_order"), F.col("revenue_date").alias("q_date")),
        (F.col("p_order") == F.col("q_order")) & (F.col("processed_date") >= F.col("q_date")),
    )
    pay_usd = convert_to_usd(qualifying, "amount", "p_currency", "processed_date", "usd", rates)
    pay_per_order = pay_usd.groupBy(F.col("p_order").alias("order_id")).agg(F.sum("usd").alias("paid"))
    in_mart = with_lines.join(pay_per_order, "order_id")
    rev_per_order = (
        convert_to_usd(in_mart, "net_revenue", "currency", "revenue_date", "rev", rates)
        .groupBy("order_id", "customer_id", "revenue_month", "paid")
        .agg(F.sum("rev").alias("rev"))
    )
    ref_usd = convert_to_usd(wh.refunds, "refund_amount", "currency", "refunded_date", "usd", rates)
    ref_per_order = ref_usd.groupBy("order_id").agg(F.sum("usd").alias("refunded"))
    rows = rev_per_order.join(ref_per_order, "order_id", "left")
    monthly = rows.groupBy("revenue_month").agg(
        F.sum("rev").alias("total_revenue_usd"),
        F.sum("paid").alias("total_payment_amount_usd"),
        F.sum("refunded").alias("total_refunds_usd"),
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    return monthly.select(
        "revenue_month", "total_revenue_usd", "total_payment_amount_usd", "total_refunds_usd",
        (F.coalesce(F.col("total_revenue_usd"), F.lit(0.0)) - F.coalesce(F.col("total_refunds_usd"), F.lit(0.0)))
        .alias("net_revenue_after_refunds_usd"),
        "order_count", "customer_count",
    )


def payment_retry_recovery(wh: Warehouse) -> DataFrame:
    """Orders whose first payment attempt failed, and how many a later attempt saved.

    Attempts reduce to one row per order before grouping: the provider and
    processed month of the order's first attempt, whether it failed, and
    whether any later attempt was authorized or captured. Groups are the first
    attempt's provider and processed month.
    """
    p = wh.payments.where(F.col("order_id").isNotNull() & F.col("attempt_number").isNotNull())
    first_key = F.struct(F.col("attempt_number"), F.col("payment_id"))
    per_order = p.groupBy("order_id").agg(
        F.min_by(F.struct("payment_provider", "processed_month", "payment_status"), first_key).alias("first"),
        F.min("attempt_number").alias("first_attempt"),
        F.max(F.when(F.col("payment_status").isin("authorized", "captured"), F.col("attempt_number")))
        .alias("last_success"),
    )
    failed_first = per_order.where(F.col("first.payment_status") == "failed")
    recovered = F.col("last_success") > F.col("first_attempt")
    out = failed_first.groupBy(
        F.col("first.payment_provider").alias("payment_provider"),
        F.col("first.processed_month").alias("processed_month"),
    ).agg(
        F.count("*").alias("failed_first_orders"),
        F.count_if(recovered).alias("recovered_orders"),
    )
    return out.withColumn("recovery_rate", F.col("recovered_orders") / F.col("failed_first_orders"))


def mart_coverage(wh: Warehouse) -> DataFrame:
    """Orders per revenue month, currency and the first outcome that applies to them.

    Lines and payments shrink to one row per order before they are joined. The
    outcomes up to 'payments_too_early' are the orders missing from the mart.
    """
    lines = wh.order_items.groupBy("order_id").agg(F.lit(True).alias("has_lines"))
    payments = wh.payments.groupBy("order_id").agg(F.lit(True).alias("has_payments"), F.max("processed_date").alias("last_paid"))
    columns = ["order_id", "revenue_month", "revenue_date", "currency", "net_revenue"]
    orders = _orders_usd(wh).groupBy(*columns).agg(F.max("net_revenue_usd").alias("usd"))
    outcome = F.expr("""CASE
        WHEN has_lines IS NULL THEN 'no_lines'
        WHEN revenue_date IS NULL THEN 'no_revenue_date'
        WHEN has_payments IS NULL THEN 'no_payments'
        WHEN last_paid IS NULL THEN 'payments_undated'
        WHEN last_paid < revenue_date THEN 'payments_too_early'
        WHEN usd IS NULL THEN 'no_usd_value'
        ELSE 'counted' END""").alias("outcome")
    return (
        orders.join(lines, "order_id", "left").join(payments, "order_id", "left")
        .groupBy("revenue_month", "currency", outcome)
        .agg(F.count("*").alias("orders"), F.sum("net_revenue").alias("net_revenue"))
    )


def products_bought_together(wh: Warehouse) -> DataFrame:
    """(product_a, product_b, orders_together, orders_a, orders_b, lift) for every pair that shares an order.

    Reversed lines don't count, and an order holds a product once. Lift above 1
    means that the pair meets more often than two independent products would.
    """
    held = wh.order_items.where("order_id IS NOT NULL AND product_sku IS NOT NULL AND NOT reversals").select(
        "order_id", "product_sku").distinct()
    single = held.groupBy("product_sku").agg(F.count("*").alias("n"))
    total = held.agg(F.count_distinct("order_id").alias("total"))
    a = held.withColumnRenamed("product_sku", "product_a")
    b = held.withColumnRenamed("product_sku", "product_b")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    return (
        pairs.join(single.selectExpr("product_sku AS product_a", "n AS orders_a"), "product_a")
        .join(single.selectExpr("product_sku AS product_b", "n AS orders_b"), "product_b")
        .join(F.broadcast(total))  # one row
        .selectExpr("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    "double(orders_together) * total / (double(orders_a) * orders_b) AS lift")
    )


def revenue_at_complete_rates(wh: Warehouse) -> DataFrame:
    """Revenue per month and currency in US dollars, at the rate of the day or else of the latest earlier day."""
    orders = wh.orders.select("revenue_month", "revenue_date", "currency", "net_revenue")
    usd = convert_at_carried_rates(orders, wh.landed("fx_rates"), "net_revenue", "currency", "revenue_date", "usd")
    return usd.groupBy("revenue_month", "currency").agg(
        F.count("*").alias("orders"),
        F.expr("count_if(usd IS NOT NULL AND (quoted_on IS NULL OR quoted_on = revenue_date))").alias("same_day"),
        F.expr("count_if(usd IS NOT NULL AND quoted_on < revenue_date)").alias("carried"),
        F.expr("count_if(usd IS NULL)").alias("unconverted"),
        F.sum("usd").alias("revenue_usd"),
    )


def order_settlement(wh: Warehouse) -> DataFrame:
    """Per order: what is due, what was paid in its currency, and whether that leaves it unpaid, underpaid, paid or overpaid.

    Every payment that has not failed counts; refunds don't. Orders that cannot be judged, because
    an amount is missing or a payment is in another currency, are 'undetermined'.
    """
    payments = wh.payments.where("order_id IS NOT NULL AND NOT (payment_status <=> 'failed')").select(
        F.col("order_id").alias("paid_order"), F.col("amount").alias("paid"), F.col("currency").alias("paid_in"))
    orders = wh.orders.select("order_id", "order_status", "currency", F.col("order_total").alias("amount_due"))
    matched = orders.join(payments, F.col("order_id") == F.col("paid_order"), "left")
    totals = matched.groupBy("order_id", "order_status", "currency", "amount_due").agg(
        F.count("paid_order").alias("payments"),
        F.expr("round(coalesce(sum(paid) FILTER (WHERE paid_in = currency), 0), 2)").alias("amount_paid"),
        F.expr("count_if(paid_order IS NOT NULL AND (paid IS NULL OR NOT (paid_in <=> currency)))").alias("unclear"))
    return totals.withColumn("balance", F.expr("round(amount_paid - amount_due, 2)")).select(
        "order_id", "order_status", "currency", "payments", "amount_due", "amount_paid", "balance",
        F.expr("""CASE
            WHEN amount_due IS NULL OR unclear > 0 THEN 'undetermined'
            WHEN payments = 0 THEN 'unpaid'
            WHEN balance < 0 THEN 'underpaid'
            WHEN balance > 0 THEN 'overpaid'
            ELSE 'paid' END""").alias("settlement"))
