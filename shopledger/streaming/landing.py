"""Land delivery files continuously: each file once, surviving restarts.

Each feed has a folder where delivery files arrive (Parquet, the feed's text
columns plus ``_source_file`` and ``_loaded_at``). A streaming query per feed
picks up new files in arrival order, lands them (null tokens, row hash) and
appends them to the feed's raw table through the file sink. The checkpoint
records which files each micro-batch read and the sink's log records which
batches committed, so a restart neither skips nor repeats a file, and a
file's rows always commit together with its batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.feeds import FEEDS, SOURCE_FILE, Feed
from shopledger.sources.csv import csv_options, text_schema, with_lineage
from shopledger.sources.raw import feed_schema, land_rows

# Column of the delivery folders that name each delivery file.
DELIVERY = "delivery"
# Tasks that list the folders of a stream. Spark's default is one per folder, which takes longer than the landing.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 16


def delivery_schema(feed: Feed) -> T.StructType:
    return feed_schema(feed).add(T.StructField(DELIVERY, T.StringType()))


def delivery_stream(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """New delivery files of ``folder`` as a stream of feed rows.

    Parquet deliveries carry their lineage columns; CSV deliveries (plain or
    gzipped, header first) get ``_source_file`` from the file name and
    ``_loaded_at`` from the file's modification time.
    """
    spark.conf.set(LISTING, min(LISTING_TASKS, int(spark.conf.get(LISTING))))
    if file_format == "csv":
        reader = spark.readStream.schema(text_schema(feed)).options(**csv_options())
    else:
        reader = spark.readStream.schema(delivery_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        return with_lineage(reader.csv(folder))
    return reader.parquet(folder)


def start_landing(
    spark: SparkSession,
    feed: str | Feed,
    deliveries: str,
    raw_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
):
    """Start the landing stream of one feed; returns the ``StreamingQuery``."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    rows = land_rows(delivery_stream(spark, feed, deliveries, max_files_per_trigger, file_format), feed)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .queryName(f"land_{feed.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def land_feeds_continuously(
    spark: SparkSession,
    deliveries_root: str,
    raw_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land everything delivered so far for all feeds and summarise the raw tables.

    Runs one available-now stream per feed (``<deliveries_root>/<feed>`` into
    ``<raw_root>/<feed>``) and returns one row per feed with the rows and
    distinct delivery files in its raw table.
    """
    queries = [
        start_landing(spark, name, f"{deliveries_root}/{name}", f"{raw_root}/{name}",
                      f"{checkpoint_root}/{name}", max_files_per_trigger=max_files_per_trigger)
        for name in FEEDS
    ]
    for q in queries:
        q.awaitTermination()
    return raw_table_summary(spark, raw_root)


def raw_table_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows and distinct delivery files of each committed raw table."""
    parts = []
    for name, feed in FEEDS.items():
        raw = spark.read.schema(feed_schema(feed)).parquet(f"{raw_root}/{name}")
        parts.append(raw.agg(
            F.lit(name).alias("feed"),
            F.count("*").alias("rows"),
            F.count_distinct(SOURCE_FILE).alias("files"),
        ))
    return reduce(DataFrame.unionByName, parts)
