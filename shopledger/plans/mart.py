"""The revenue mart: orders fanned out over items, qualifying payments and refunds.

One row per order x item x payment processed on or after the revenue date
(any status) x refund (or none). Each row repeats the order's whole revenue,
so sums over the mart count an order once per row; distinct counts do not.
Amounts are converted to US dollars with the rate of their own date and
currency.

Plan: the customer and rate lookups attach to each input before the fan-out,
so they touch one row per order, payment or refund rather than one per mart
row. A customer with very many orders, and orders without a customer, never gather in one task. The three fan-out joins all key on ``order_id`` and share one hash
partitioning, so each input is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import BASE_CURRENCY, to_usd
from shopledger.operators.history import VALID_FROM, VALID_TO, join_versions, shared_periods, with_gaps
from shopledger.operators.skew import lookup_left

MART_COLUMNS = (
    "revenue_date", "revenue_month", "revenue_quarter", "order_id", "customer_id",
    "client_type", "order_status", "currency", "net_revenue", "normalised_revenue",
    "product_id", "product_name", "country", "marketing_opt_in", "payment_provider",
    "payment_status", "payment_amount", "normalised_payment_amount", "payment_currency",
    "processed_date", "processed_month", "processed_quarter", "refund_amount",
    "normalised_refund_amount", "refund_currency", "refund_reason", "refunded_date",
    "refunded_month", "refunded_quarter",
)


def usd_rates(fx_clean: DataFrame, *kept: Column) -> DataFrame:
    """Rate rows quoted against US dollars: (rate_date, rate_currency, rate), followed by the columns ``kept``."""
    return fx_clean.where(F.col("base_currency") == BASE_CURRENCY).select(
        F.col("calendar_date").alias("rate_date"),
        F.col("quote_currency").alias("rate_currency"),
        "rate",
        *kept,
    )


def convert_to_usd(
    df: DataFrame, amount: str, currency: str, on_date: str, out: str, rates: DataFrame
) -> DataFrame:
    """Add ``out``: ``amount`` in US dollars at the rate of ``on_date`` and ``currency``.

    A left lookup: every matching rate row gives its own output row, and a
    row with no rate keeps one row with NULL ``out`` (unless it is in dollars).
    The rate table joins under an alias rather than renamed columns, so every
    lookup in a plan is the same broadcast and Spark builds it once.
    """
    side = f"__{out}"
    r = rates.alias(side)
    joined = df.join(
        r,
        (F.col(on_date) == F.col(f"{side}.rate_date")) & (F.col(currency) == F.col(f"{side}.rate_currency")),
        "left",
    )
    converted = to_usd(F.col(amount), F.col(currency), F.col(f"{side}.rate")).alias(out)
    return joined.select(*[df[c] for c in df.columns], converted)


def _item_columns(items: DataFrame, *kept: str) -> DataFrame:
    return items.select(
        F.col("order_id").alias("__i_order"),
        F.col("product_sku").alias("product_id"),
        "product_name",
        *kept,
    )


def _payment_columns(payments: DataFrame, *kept: str) -> DataFrame:
    return payments.select(
        F.col("order_id").alias("__p_order"),
        "payment_provider",
        "payment_status",
        F.col("amount").alias("payment_amount"),
        F.col("currency").alias("payment_currency"),
        "processed_date",
        "processed_month",
        "processed_quarter",
        *kept,
    )


def _refund_columns(refunds: DataFrame, *kept: str) -> DataFrame:
    return refunds.select(
        F.col("order_id").alias("__r_order"),
        "refund_amount",
        F.col("currency").alias("refund_currency"),
        F.col("reason").alias("refund_reason"),
        "refunded_date",
        "refunded_month",
        "refunded_quarter",
        *kept,
    )


def revenue_mart(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    delivered_orders: DataFrame | None = None,
) -> DataFrame:
    """Join the mart. ``delivered_orders``, the raw orders, are a cheaper place to find the frequent customers."""
    details = customers.select("customer_id", "country", "marketing_opt_in")
    o = lookup_left(orders, details, "customer_id", "order_id", counted=delivered_orders)
    o = convert_to_usd(o, "net_revenue", "currency", "revenue_date", "normalised_revenue", rates)

    i = _item_columns(items)
    p = _payment_columns(payments)
    p = convert_to_usd(
        p, "payment_amount", "payment_currency", "processed_date", "normalised_payment_amount", rates
    )

    r = _refund_columns(refunds)
    r = convert_to_usd(
        r, "refund_amount", "refund_currency", "refunded_date", "normalised_refund_amount", rates
    )

    m = (
        o.join(i, F.col("order_id") == F.col("__i_order"), "inner")
        .join(
            p,
            (F.col("order_id") == F.col("__p_order")) & (F.col("processed_date") >= F.col("revenue_date")),
            "inner",
        )
        .join(r, F.col("order_id") == F.col("__r_order"), "left")
    )
    return m.select(*MART_COLUMNS)


def mart_versions(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    delivered_orders: DataFrame,
) -> DataFrame:
    """Every row that the mart ever had, and when: what ``revenue_mart`` gives at any period, in one pass.

    The inputs hold all versions that ever counted, with their periods (``valid_from`` until before ``valid_to``).
    """
    held = (VALID_FROM, VALID_TO)
    known = with_gaps(customers.select("customer_id", "country", "marketing_opt_in", *held), ["customer_id"])
    details = known.groupBy("customer_id").agg(
        F.collect_list(F.struct("country", "marketing_opt_in", *[F.col(c).alias(f"__{c}") for c in held])).alias("__known"))
    rates = with_gaps(rates, ["rate_date", "rate_currency"])

    def in_usd(df: DataFrame, amount: str, currency: str, on_date: str, out: str) -> DataFrame:
        same = (F.col(on_date) == F.col("rate_date")) & (F.col(currency) == F.col("rate_currency"))
        priced = join_versions(df, rates, same, "left")
        return priced.withColumn(out, to_usd(F.col(amount), F.col(currency), F.col("rate"))).drop(*rates.columns[:3])

    o = lookup_left(orders, details, "customer_id", "order_id", counted=delivered_orders)
    together = F.filter("__known", lambda k: shared_periods(k[f"__{VALID_FROM}"], k[f"__{VALID_TO}"]))
    o = o.select(*orders.columns, F.explode_outer(together).alias("__k")).select("*", "__k.*").drop("__k", "__known")
    o = o.withColumns({
        VALID_FROM: F.greatest(VALID_FROM, f"__{VALID_FROM}"), VALID_TO: F.least(VALID_TO, f"__{VALID_TO}"),
    }).drop(*[f"__{c}" for c in held])
    o = in_usd(o, "net_revenue", "currency", "revenue_date", "normalised_revenue")
    p = in_usd(_payment_columns(payments, *held), "payment_amount", "payment_currency", "processed_date",
               "normalised_payment_amount")
    r = in_usd(_refund_columns(refunds, *held), "refund_amount", "refund_currency", "refunded_date",
               "normalised_refund_amount")
    m = join_versions(o, _item_columns(items, *held), F.col("order_id") == F.col("__i_order"))
    m = join_versions(
        m, p, (F.col("order_id") == F.col("__p_order")) & (F.col("processed_date") >= F.col("revenue_date")))
    m = join_versions(m, with_gaps(r, ["__r_order"]), F.col("order_id") == F.col("__r_order"), "left")
    return m.select(*MART_COLUMNS, *held)
