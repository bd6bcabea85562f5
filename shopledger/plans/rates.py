"""US-dollar conversion that carries the last known exchange rate over days without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.casts import strict_date, strict_double
from shopledger.functions.money import BASE_CURRENCY, to_usd
from shopledger.operators.dedup import keep_one_per_key
from shopledger.operators.lookup import bounded_broadcast


def carried_rates(landed: DataFrame) -> DataFrame:
    """(rate_currency, rate_date, rate, quoted_on) for every day from a currency's first rate to the last day with any rate.

    ``landed`` holds raw rate rows. Each day and currency keeps its latest loaded rate against US
    dollars that is above zero; ``quoted_on`` is the day it was quoted for.
    """
    rates = landed.select(
        strict_date("date").alias("quoted_on"), F.col("quote_currency").alias("rate_currency"),
        strict_double("rate").alias("rate"), "base_currency", "_loaded_at", "_row_hash",
    ).where((F.col("base_currency") == BASE_CURRENCY) & (F.col("rate") > 0) & F.col("quoted_on").isNotNull())
    rates = keep_one_per_key(rates, ["rate_currency", "quoted_on"], [F.desc("_loaded_at"), F.desc("_row_hash")])
    following = F.lead("quoted_on").over(Window.partitionBy("rate_currency").orderBy("quoted_on"))
    last = rates.agg(F.max("quoted_on").alias("last"))
    until = F.coalesce(F.date_sub(following, 1), F.col("last"))
    return rates.join(F.broadcast(last)).select(  # one row
        "rate_currency", "quoted_on", "rate", until.alias("until")
    ).select("rate_currency", F.explode(F.sequence("quoted_on", "until")).alias("rate_date"), "rate", "quoted_on")


def convert_at_carried_rates(
    rows: DataFrame, landed_rates: DataFrame, amount: str, currency: str, on_date: str, out: str
) -> DataFrame:
    """Add ``out``, the amount in US dollars, and ``quoted_on``, the day of the rate used (NULL for US dollars).

    Rows later than every rate take the last one. One row per row of ``rows``.
    """
    rates = carried_rates(landed_rates)
    last = rates.agg(F.max("rate_date")).first()[0]
    day = F.least(F.col(on_date), F.lit(last)) if last else F.col(on_date)
    wanted = F.when((F.col(currency) != BASE_CURRENCY) & F.col(on_date).isNotNull(), F.col(currency))
    joined = rows.join(bounded_broadcast(rates), (wanted == F.col("rate_currency")) & (day == F.col("rate_date")), "left")
    return joined.select(*rows.columns, to_usd(F.col(amount), F.col(currency), F.col("rate")).alias(out), "quoted_on")
