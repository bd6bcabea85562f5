"""Cheap estimates: distinct counts from mergeable sketches, quantiles by rank.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) with 2^14
registers: a relative standard error near 0.8%, so a 5% bound is about six
standard errors, and small sets are held as exact coupon lists. Sketches are
partial aggregates, so they merge across partitions before the shuffle and
could be stored per day and unioned later.

Quantiles use ``percentile_approx``, whose answer is a value of the group
whose rank is within n / accuracy of the exact rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.plans.warehouse import Warehouse

SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(c: str) -> Column:
    """Estimated distinct non-NULL values of column ``c``."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)), F.lit(0)).cast("long")


def approx_distinct_customers_by_month(wh: Warehouse) -> DataFrame:
    return wh.mart.groupBy("revenue_month").agg(
        approx_distinct("customer_id").alias("approx_customers"),
        approx_distinct("order_id").alias("approx_orders"),
    )


def approx_order_value_quantiles(wh: Warehouse) -> DataFrame:
    q = F.percentile_approx("net_revenue", list(QUANTILES), QUANTILE_ACCURACY)
    out = wh.orders.where(F.col("net_revenue").isNotNull()).groupBy("currency", "revenue_month").agg(
        F.count("*").alias("orders"), q.alias("q")
    )
    return out.select(
        "currency", "revenue_month", "orders",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_visitors_by_campaign(wh: Warehouse) -> DataFrame:
    return wh.clicks.groupBy("campaign", "utm_source").agg(
        F.count("*").alias("clicks"),
        approx_distinct("anonymous_id").alias("approx_visitors"),
        approx_distinct("customer_id").alias("approx_customers"),
    )
