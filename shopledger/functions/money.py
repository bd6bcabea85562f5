"""Money expressions: revenue rules and conversion to US dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "USD"


def default_currency(c: Column) -> Column:
    """A missing order currency is taken to be US dollars."""
    return F.coalesce(c, F.lit(BASE_CURRENCY))


def order_net_revenue(total: Column, shipping: Column, discount: Column) -> Column:
    """Total minus shipping minus discount; only a missing discount counts as 0."""
    return total - shipping - F.coalesce(discount, F.lit(0.0))


def line_revenue(quantity: Column, unit_price: Column, line_discount: Column) -> Column:
    """Quantity times (unit price plus the per-unit line discount, missing as 0)."""
    return quantity * (unit_price + F.coalesce(line_discount, F.lit(0.0)))


def round_cents(x: Column) -> Column:
    """Round to cents, half away from zero, on the scaled value."""
    return F.round(x * 100, 0) / 100


def to_usd(amount: Column, currency: Column, rate: Column) -> Column:
    """Convert an amount given ``rate`` units of its currency per US dollar.

    US dollars pass through unrounded; a missing or zero rate gives NULL;
    otherwise the amount divided by the rate, rounded to cents.
    """
    return (
        F.when(currency == BASE_CURRENCY, amount)
        .when(rate.isNull() | (rate == 0), F.lit(None).cast("double"))
        .otherwise(round_cents(amount / rate))
    )
