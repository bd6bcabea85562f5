"""Which customers will order again soon, learned from what was known at an earlier date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import settled

AHEAD = dt.timedelta(days=90)
#: Spans before the cut-off, in days, over which orders and clicks are counted.
SPANS = (30, 90, 180)
NEVER = 1000  # days since an event that never happened


def _recent(events: DataFrame, cutoff: dt.datetime, name: str) -> DataFrame:
    """Per customer: how many events before the cut-off, how many in each span, days since the first and the last."""
    age = F.timestamp_diff("SECOND", F.col("at"), F.lit(cutoff)) / 86400
    return events.where(F.col("at") < F.lit(cutoff)).groupBy("customer_id").agg(
        F.count("*").alias(name), F.min(age).alias(f"{name}_last"), F.max(age).alias(f"{name}_first"),
        *[F.count(F.when(age <= days, 1)).alias(f"{name}_{days}") for days in SPANS])


def customers_at(orders: DataFrame, clicks: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """One row per customer with an order before ``cutoff``: traits from then, and whether one followed within ``AHEAD``.

    ``orders`` and ``clicks`` are (customer_id, at). Only the label looks past the cut-off.
    """
    later = orders.where((F.col("at") >= F.lit(cutoff)) & (F.col("at") < F.lit(cutoff + AHEAD))).select("customer_id").distinct()
    traits = _recent(orders, cutoff, "orders").join(_recent(clicks, cutoff, "clicks"), "customer_id", "left")
    return traits.join(later.withColumn("again", F.lit(True)), "customer_id", "left").na.fill(False, ["again"])


def repurchase_model(orders: DataFrame, clicks: DataFrame, cutoff: dt.datetime, train_cutoff: dt.datetime) -> DataFrame:
    """(customer_id, orders_before, ordered_again, probability) for each customer who had ordered before ``cutoff``.

    A logistic regression learns from the customers of ``train_cutoff`` and the ``AHEAD`` after it, which must
    end by ``cutoff``. Where they all did the same, everybody gets their share of reorders.
    """
    if train_cutoff + AHEAD > cutoff:
        raise ValueError("the training period must end before the cut-off")
    timed = [e.where("customer_id IS NOT NULL AND at IS NOT NULL") for e in (orders, clicks)]
    past = settled(customers_at(*timed, train_cutoff), "repurchase")
    now = settled(customers_at(*timed, cutoff), "repurchase")
    names = [c for c in past.columns if c not in ("customer_id", "again")]
    values = [F.log1p(F.coalesce(F.col(c), F.lit(NEVER if c.endswith(("_last", "_first")) else 0))).alias(c) for c in names]
    prepared = lambda rows: VectorAssembler(inputCols=names, outputCol="traits").transform(
        rows.select("customer_id", F.col("orders").alias("orders_before"), "again", F.col("again").cast("double").alias("label"), *values))
    share, kinds = past.agg(F.avg(F.col("again").cast("double")), F.count_distinct("again")).first()
    result = ["customer_id", "orders_before", F.col("again").alias("ordered_again")]
    if kinds < 2:
        return prepared(now).select(*result, F.lit(float(share or 0)).alias("probability"))
    scaler = StandardScaler(inputCol="traits", outputCol="scaled", withMean=True).fit(prepared(past))
    model = LogisticRegression(featuresCol="scaled", regParam=0.01).fit(scaler.transform(prepared(past)))
    scored = model.transform(scaler.transform(prepared(now)))
    return scored.select(*result, vector_to_array("probability")[1].alias("probability"))
