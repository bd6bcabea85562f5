"""A corpus from raw documents to token ids, one stored stage after another.

Toxic documents go, one of each group of near copies stays, documents that hold
benchmark items go, personal data is masked, and the remaining texts become
token ids. Each stage works on all that its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import bpe, decontaminate, personal_data, simhash, toxicity
from shopledger.llm.tables import ID, read_table
from shopledger.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones among them, does not reject."""
    labels = read_table(spark, folder, "labels").selectExpr(ID, "toxic AS label")
    return toxicity.keep_ordinary(docs, toxicity.train_toxicity(docs, labels))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(row_key, row): each whole row beside its id, or, without one, beside a number from its text beyond usual ids."""
    text_key = "shiftleft(1L, 62) | shiftrightunsigned(xxhash64(coalesce(text, '')), 2)"
    return docs.select(F.expr(f"coalesce({ID}, {text_key})").alias("row_key"), F.struct("*").alias("row"))


def keyed_texts(keyed: DataFrame) -> DataFrame:
    """The texts with their row keys as ids."""
    return keyed.select(F.col("row_key").alias(ID), F.col("row.text").alias("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; one without an id only where none has one.

    Of rows that repeat both id and text, one stays.
    """
    same = F.xxhash64(F.coalesce("row.text", F.lit("")))
    keyed = keyed_rows(docs)
    nameless = keyed.where(f"row.{ID} IS NULL").dropDuplicates(["row_key"])  # any number of copies, so before the join
    single = keyed.where(f"row.{ID} IS NOT NULL").unionByName(nameless)
    kept = simhash.near_duplicates(keyed_texts(single)).where(f"{ID} = component_id").select(F.col(ID).alias("row_key"))
    rows = single.join(kept, "row_key", "left_semi").withColumn("same", same)
    return rows.dropDuplicates(["row_key", "same"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = keyed_rows(docs)
    found = decontaminate.contaminated(keyed_texts(keyed), read_table(spark, folder, "benchmark"))
    leaks = found.select(F.col(ID).alias("row_key")).distinct()
    return keyed.join(leaks, "row_key", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    model = personal_data.fit_span_model(personal_data.with_spans(docs.select(ID, "text")))
    return personal_data.mask_spans(docs, model)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next stage reads it."""
    out, docs = run_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
