"""Every version of a customer's details with its period of validity, which the customer dimension overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.feeds import LOADED_AT, ROW_HASH
from shopledger.functions.casts import strict_boolean
from shopledger.operators.dedup import keep_one_per_key

DETAILS = ("email", "full_name", "country", "marketing_opt_in")


def customer_history(landed: DataFrame) -> DataFrame:
    """(customer_id, version, details, valid_from, valid_to) from landed raw customers; the current version has no end.

    A row sent again counts at its first load only. Of different rows loaded at one time the one with
    the greatest row hash counts. A version starts where a detail differs from the row before, so
    periods follow each other without gaps, and a later load ends the last version but changes no
    earlier one. Rows without a customer id are left out.
    """
    known = landed.where(F.col("customer_id").isNotNull()).select("customer_id", *DETAILS, LOADED_AT, ROW_HASH)
    first = keep_one_per_key(known, ["customer_id", ROW_HASH], [F.col(LOADED_AT)])
    rows = keep_one_per_key(first, ["customer_id", LOADED_AT], [F.desc(ROW_HASH)])
    rows = rows.withColumn("marketing_opt_in", strict_boolean("marketing_opt_in"))
    by_load = Window.partitionBy("customer_id").orderBy(LOADED_AT)
    details = F.struct(*DETAILS)
    starts = rows.withColumn("__before", F.lag(details).over(by_load)).where(~details.eqNullSafe(F.col("__before")))
    return starts.select(
        "customer_id", F.row_number().over(by_load).cast("long").alias("version"), *DETAILS,
        F.col(LOADED_AT).alias("valid_from"), F.lead(LOADED_AT).over(by_load).alias("valid_to"))
