"""Learned scores: payment failure risk and refund fraud risk.

Both models are Spark ML pipelines (index and one-hot encode the categorical
fields, assemble with the numeric ones, logistic regression), trained on a
fixed 80% of rows chosen by a hash of the row's id and evaluated on the
other 20%. Every row is scored; ``split`` tells which part it was in.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.plans.warehouse import Warehouse
from shopledger.session import settled

log = logging.getLogger(__name__)

TRAIN_SHARE_PERCENT = 80


@dataclass(frozen=True)
class Scored:
    rows: DataFrame
    held_out_auc: float


def split_column(id_col: str) -> F.Column:
    """'train' for a fixed share of ids, else 'test'; the same id always lands the same."""
    bucket = F.pmod(F.xxhash64(F.col(id_col)), F.lit(100))
    return F.when(bucket < TRAIN_SHARE_PERCENT, F.lit("train")).otherwise(F.lit("test"))


def fit_and_score(rows: DataFrame, categorical: list[str], numeric: list[str], label: str) -> Scored:
    """Train on labelled rows of the 'train' split, score every row, report held-out area under ROC."""
    cat_in = [f"__{c}_text" for c in categorical]
    prepared = rows.select(
        "*",
        *[F.coalesce(F.col(c).cast("string"), F.lit("(missing)")).alias(t) for c, t in zip(categorical, cat_in)],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"__{c}_num") for c in numeric],
        *[F.col(c).isNull().cast("double").alias(f"__{c}_missing") for c in numeric],
    )
    prepared = settled(prepared, "model")  # read once for the categories, for training, for the evaluation and for the scores
    indexer = StringIndexer(inputCols=cat_in, outputCols=[f"{t}_idx" for t in cat_in], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{t}_idx" for t in cat_in], outputCols=[f"{t}_vec" for t in cat_in],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{t}_vec" for t in cat_in] + [f"__{c}_num" for c in numeric] + [f"__{c}_missing" for c in numeric],
        outputCol="__features",
    )
    model_spec = LogisticRegression(featuresCol="__features", labelCol=label, maxIter=50, regParam=0.01)
    pipeline = Pipeline(stages=[indexer, encoder, assembler, model_spec])
    labelled = F.col(label).isNotNull()
    model = pipeline.fit(prepared.where(labelled & (F.col("split") == "train")))
    scored = model.transform(prepared)
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(scored.where(labelled & (F.col("split") == "test")))
    log.info("held-out area under ROC for %s: %.3f", label, auc)
    out = scored.withColumn("score", vector_to_array("probability")[1]).withColumn(
        "predicted", F.col("prediction") == 1.0
    )
    return Scored(out.select(*rows.columns, "score", "predicted"), auc)


def payment_failure_model(wh: Warehouse) -> Scored:
    """Risk that a payment attempt fails, from provider, method, currency, amount and attempt.

    The attempt number enters both as a number and as a category, since the
    failure rate does not move in one direction with it.
    """
    p = wh.payments.select(
        "payment_id", "order_id", "payment_provider", "payment_method", "currency", "amount",
        "attempt_number",
        (F.col("payment_status") == "failed").cast("double").alias("failed"),
        split_column("payment_id").alias("split"),
    ).where(F.col("payment_id").isNotNull())
    p = p.withColumn("attempt", F.col("attempt_number").cast("string"))
    return fit_and_score(
        p, ["payment_provider", "payment_method", "currency", "attempt"], ["amount", "attempt_number"], "failed"
    )


def refund_fraud_model(wh: Warehouse) -> Scored:
    """Risk that a refund is for fraud, from its order, payment and customer.

    Refunds join their order (status, currency, client type, amounts), the
    payment they name (provider, method, status, attempt) and the order's
    customer (country, opt-in); each lookup is by a unique key.
    """
    refunds = wh.refunds.select(
        "refund_id", "order_id", "payment_id", "refund_amount", F.col("currency").alias("refund_currency"),
        (F.lower(F.trim("reason")) == "fraud").cast("double").alias("fraud"),
        split_column("refund_id").alias("split"),
    ).where(F.col("refund_id").isNotNull())
    orders = wh.orders.select(
        "order_id", "customer_id", "client_type", "order_status", F.col("currency").alias("order_currency"),
        "order_total", "net_revenue",
    )
    payments = wh.payments.select(
        "payment_id", "payment_provider", "payment_method", "payment_status", "attempt_number",
    )
    customers = wh.customers.select("customer_id", "country", "marketing_opt_in")
    rows = (
        refunds.join(orders, "order_id", "left")
        .join(payments, "payment_id", "left")
        .join(customers, "customer_id", "left")
        .withColumn("refund_share", F.try_divide(F.col("refund_amount"), F.col("order_total")))
    )
    rows = rows.select(
        "refund_id", "order_id", "payment_id", "customer_id", "refund_amount", "refund_currency",
        "order_status", "order_currency", "client_type", "order_total", "net_revenue",
        "payment_provider", "payment_method", "payment_status", "attempt_number",
        "country", "marketing_opt_in", "refund_share", "fraud", "split",
    )
    return fit_and_score(
        rows,
        ["refund_currency", "order_status", "order_currency", "client_type", "payment_provider",
         "payment_method", "payment_status", "country", "marketing_opt_in"],
        ["refund_amount", "order_total", "net_revenue", "attempt_number", "refund_share"],
        "fraud",
    )
