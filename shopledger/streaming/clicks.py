"""Hourly click counts kept up to date as click files arrive.

Each click is counted once, at its first arrival, however late it lands. Of the versions
that arrive in the same micro-batch the earliest ``_loaded_at`` wins, and among copies loaded
together the greatest row hash, as in staging. Spark's streaming deduplication
then remembers every click id (no watermark, because a re-sent copy may come at any
time) and lets only new ones through. A second stream over these first arrivals appends, for
each micro-batch, the clicks that it adds per hour and UTM source; their sum is the current
count. The file sink and the checkpoint make every micro-batch commit exactly once, so a
restart does not double count.

Rows are worked on in groups of many clicks, never one click at a time. The state
holds every click id; the RocksDB state store keeps it on local disk rather than in executor memory.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.feeds import MARKETING_CLICKS
from shopledger.functions.casts import strict_timestamp
from shopledger.sources.raw import land_rows
from shopledger.streaming.landing import delivery_stream

COUNT_SCHEMA = "hour_start timestamp_ntz, utm_source string, clicks long, identified_clicks long"
FIRST_SCHEMA = "hour_start timestamp_ntz, utm_source string, identified boolean"
VERSION_SCHEMA = f"click_id string, {FIRST_SCHEMA}"
# Groups that the clicks of a micro-batch are dealt into; a group is held in memory.
CLICK_GROUPS = 2048
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The functions below run in Python workers on the executors. They are
# shipped by value, so the workers need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _first_versions(rows: pd.DataFrame) -> pd.DataFrame:
    """Per click the version loaded first; of those loaded together, the one with the greatest hash."""
    in_turn = rows.sort_values(["_loaded_at", "_row_hash"], ascending=[True, False])
    return in_turn.drop_duplicates("click_id")[["click_id", "hour_start", "utm_source", "identified"]]


def _added_counts(rows: pd.DataFrame) -> pd.DataFrame:
    by_hour = rows.groupby(["hour_start", "utm_source"], dropna=False, as_index=False)
    return by_hour.agg(clicks=("identified", "size"), identified_clicks=("identified", "sum"))


def start_first_arrivals(
    spark: SparkSession,
    deliveries: str,
    arrivals_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream that keeps the first arrival of every click; returns the query."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    clicks = land_rows(delivery_stream(spark, MARKETING_CLICKS, deliveries, max_files_per_trigger), MARKETING_CLICKS)
    versions = clicks.select(
        "click_id",
        F.date_trunc("hour", strict_timestamp("clicked_at")).cast("timestamp_ntz").alias("hour_start"),
        "utm_source",
        F.col("customer_id").isNotNull().alias("identified"),
        "_loaded_at",
        "_row_hash",
    )
    group = F.pmod(F.xxhash64("click_id"), F.lit(CLICK_GROUPS))
    first = versions.groupBy(group).applyInPandas(_first_versions, VERSION_SCHEMA).dropDuplicates(["click_id"]).drop("click_id")
    return _start_sink(first, arrivals_path, checkpoint, "click_first_arrivals", available_now)


def start_click_counts(
    spark: SparkSession,
    arrivals_path: str,
    counts_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the stream that counts first arrivals as they come; returns the query."""
    first = spark.readStream.schema(FIRST_SCHEMA).parquet(arrivals_path)
    counts = first.groupBy(F.to_date("hour_start")).applyInPandas(_added_counts, COUNT_SCHEMA)
    return _start_sink(counts, counts_path, checkpoint, "click_counts_hourly", available_now)


def _start_sink(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool):
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Clicks per hour and UTM source over all micro-batches so far."""
    added = spark.read.schema(COUNT_SCHEMA).parquet(counts_path)
    return added.groupBy("hour_start", "utm_source").agg(
        F.sum("clicks").alias("clicks"), F.sum("identified_clicks").alias("identified_clicks"))


def click_counts_hourly(spark: SparkSession, deliveries: str, work: str) -> DataFrame:
    """Count all click files delivered so far, then return the current counts.

    ``work`` holds the first-arrival table, the count table and both checkpoints.
    """
    start_first_arrivals(spark, deliveries, f"{work}/arrivals", f"{work}/checkpoints/arrivals").awaitTermination()
    start_click_counts(spark, f"{work}/arrivals", f"{work}/counts", f"{work}/checkpoints/counts").awaitTermination()
    return current_counts(spark, f"{work}/counts")
