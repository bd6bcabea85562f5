"""Revenue as it stood at each month-end closing, and how later deliveries restated it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.feeds import LOADED_AT
from shopledger.functions.money import BASE_CURRENCY, to_usd
from shopledger.operators.history import VALID_FROM, VALID_TO, version_periods
from shopledger.operators.lookup import bounded_broadcast
from shopledger.plans import transforms as tr
from shopledger.plans.mart import usd_rates
from shopledger.plans.staging import typed_fx_rates, typed_orders

EXACT = "decimal(30, 6)"


def revenue_restatements(orders: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders and US-dollar revenue per closing and revenue month, and the change since the closing before.

    ``orders`` and ``rates`` are landed raw rows; ``first`` and ``last`` lie in the first and
    last month to close. A closing knows the rows loaded by the end of its month. Every order and
    rate version gets the closings at which it counts, so all closings come from one pass:
    amounts are summed per month and range of closings before they are spread over it.
    """
    closings = (last.year - first.year) * 12 + last.month - first.month + 1
    number = F.greatest(F.lit(0), (F.year(LOADED_AT) - first.year) * 12 + F.month(LOADED_AT) - first.month)
    known = lambda rows: rows.withColumn("closing", number).where(F.col("closing") < closings)
    periods = [VALID_FROM, VALID_TO]
    kept = tr.orders_enriched(typed_orders(version_periods(known(orders), ["order_id"], "closing"), *periods), *periods)
    kept = kept.select("revenue_date", "revenue_month", "currency", "net_revenue", VALID_FROM,
                       F.coalesce(VALID_TO, F.lit(closings)).alias(VALID_TO))
    clean = tr.fx_rates_clean(typed_fx_rates(version_periods(known(rates), ["date"], "closing"), *periods), *periods)
    rated = usd_rates(clean, F.col(VALID_FROM).alias("rate_from"), F.coalesce(VALID_TO, F.lit(closings)).alias("rate_to"))
    priced = kept.where(F.col("currency") != BASE_CURRENCY).join(
        bounded_broadcast(rated, upper_bound=rates),
        (F.col("revenue_date") == F.col("rate_date")) & (F.col("currency") == F.col("rate_currency"))
        & (F.col(VALID_FROM) < F.col("rate_to")) & (F.col("rate_from") < F.col(VALID_TO)))
    priced = priced.select(
        "revenue_month", F.greatest(VALID_FROM, "rate_from").alias(VALID_FROM), F.least(VALID_TO, "rate_to").alias(VALID_TO),
        F.lit(0).alias("orders"), to_usd(F.col("net_revenue"), F.col("currency"), F.col("rate")).alias("usd"))
    counted = kept.select("revenue_month", VALID_FROM, VALID_TO, F.lit(1).alias("orders"),
                          F.when(F.col("currency") == BASE_CURRENCY, F.col("net_revenue")).alias("usd"))
    ranges = counted.unionByName(priced).groupBy("revenue_month", *periods).agg(
        F.sum("orders").alias("orders"), F.sum(F.col("usd").cast(EXACT)).alias("usd"))
    # a month stays in the report after all its orders have moved away
    spread = ranges.withColumn("closing", F.explode(F.sequence(F.col(VALID_FROM), F.lit(closings - 1))))
    holds = F.col("closing") < F.col(VALID_TO)
    totals = spread.groupBy("closing", "revenue_month").agg(
        F.sum(F.when(holds, F.col("orders")).otherwise(0)).alias("orders"),
        F.round(F.coalesce(F.sum(F.when(holds, F.col("usd"))), F.lit(0)), 2).alias("usd"))
    before = F.lag("usd", 1, 0).over(Window.partitionBy("revenue_month").orderBy("closing"))
    start = F.lit(first.replace(day=1))
    return totals.select(
        F.last_day(F.add_months(start, F.col("closing"))).alias("closing_date"), "revenue_month", "orders",
        F.col("usd").cast("double").alias("revenue_usd"), (F.col("usd") - before).cast("double").alias("change_usd"))
