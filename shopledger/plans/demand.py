"""Units of each product expected in the coming quarter, from its average month before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.session import settled

AHEAD = 3  # months
#: Numbers of months that an average may reach back; the past decides which is best.
SPANS = (3, 6, 12, 18)


def _average(months_before: Column, span: int, since: int) -> Column:
    """Units a month over the ``span`` months that end ``since`` months before the cut-off."""
    counts = (months_before > since) & (months_before <= since + span)
    return F.sum(F.when(counts, F.col("units")).otherwise(0)) / span


def demand_forecast(lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """(product_sku, month, units, forecast_units) for the ``AHEAD`` months from ``cutoff``, the first day of a month.

    ``lines`` is (product_sku, at, quantity); rows without a product or time don't count, and a missing
    quantity is 0. Products need a line before the cut-off. The forecast is the product's average
    month over the span that would have forecast the ``AHEAD`` months before the cut-off best;
    later lines only fill ``units``.
    """
    before = (F.lit(cutoff.year * 12 + cutoff.month) - F.year("at") * 12 - F.month("at")).alias("before")
    monthly = lines.where("product_sku IS NOT NULL AND at IS NOT NULL").groupBy("product_sku", before).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    age = F.col("before")
    in_month = lambda m: F.sum(F.when(age == m, F.col("units")).otherwise(0))
    products = settled(monthly.groupBy("product_sku").agg(
        F.max(age).alias("oldest"),
        *[_average(age, s, 0).alias(f"average_{s}") for s in SPANS],
        *[_average(age, s, AHEAD).alias(f"earlier_{s}") for s in SPANS],
        *[in_month(m).alias(f"past_{m}") for m in range(1, AHEAD + 1)],
        F.array(*[in_month(-m) for m in range(AHEAD)]).alias("later"),
    ).where("oldest > 0"), "demand")
    misses = products.agg(*[
        F.sum(sum((F.col(f"past_{m}") - F.col(f"earlier_{s}")) ** 2 for m in range(1, AHEAD + 1))).alias(str(s)) for s in SPANS
    ]).first()
    best = min(SPANS, key=lambda s: misses[str(s)] or 0)
    return products.select("product_sku", F.posexplode("later").alias("ahead", "units"), F.col(f"average_{best}").alias("forecast_units")).select(
        "product_sku", F.add_months(F.lit(cutoff), F.col("ahead")).alias("month"), "units", "forecast_units")
