"""Load delivered feed files into raw tables, each delivery file once.

A raw table only ever grows. Each load is a part of its own that counts once it
is committed: the rows of a load are all present or all absent, and what a load
leaves behind when it stops half way is never read, so running it again is
safe. Files already present in the raw table (by ``_source_file``) are skipped, so
re-delivered or re-run files add no rows.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.feeds import FEEDS, ROW_HASH, SOURCE_FILE, Feed
from shopledger.operators.lookup import bounded_broadcast
from shopledger.sources.commits import committed, part_path, write_part
from shopledger.sources.raw import feed_schema, land_rows

log = logging.getLogger(__name__)


def raw_schema(feed: Feed) -> T.StructType:
    return feed_schema(feed).add(T.StructField(ROW_HASH, T.StringType()))


def read_raw_table(spark: SparkSession, feed: str | Feed, path: str) -> DataFrame | None:
    """The committed rows of a raw table, or None when nothing was loaded yet."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    parts = committed(spark, path)
    if not parts:
        return None
    return spark.read.schema(raw_schema(feed)).parquet(*[part_path(path, p) for p in parts])


@dataclass(frozen=True)
class LoadResult:
    feed: str
    rows_read: int
    rows_new: int  # those of them in files that the table did not hold
    rows_written: int
    table_rows: int
    seconds: float

    @property
    def reconciled(self) -> bool:
        """Whether the load added exactly the rows that came with new files."""
        return self.rows_written == self.rows_new


def land_feed(spark: SparkSession, delivered: DataFrame, feed: str | Feed, path: str) -> LoadResult:
    """Land the delivery files of ``delivered`` that ``path`` does not hold yet.

    ``delivered`` has the feed's text columns plus ``_source_file`` and
    ``_loaded_at``. It is read once: its rows are counted on their way into the
    table. Returns row counts for reconciliation.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    started = time.monotonic()
    read, new, number = Observation(), Observation(), F.count(F.lit(1)).alias("rows")
    rows = land_rows(delivered.observe(read, number), feed)
    existing = read_raw_table(spark, feed, path)
    if existing is not None:
        loaded = existing.select(SOURCE_FILE).distinct()
        rows = rows.join(bounded_broadcast(loaded), SOURCE_FILE, "left_anti")
        rows = rows.select(*raw_schema(feed).fieldNames())
    before = existing.count() if existing is not None else 0
    write_part(rows.observe(new, number), path, uuid.uuid4().hex)
    after = read_raw_table(spark, feed, path)
    table_rows = after.count() if after is not None else 0
    result = LoadResult(
        feed=feed.name,
        rows_read=read.get["rows"],
        rows_new=new.get["rows"],
        rows_written=table_rows - before,
        table_rows=table_rows,
        seconds=time.monotonic() - started,
    )
    log.info("landed %s: %d rows written, %d in table, %.1fs", feed.name, result.rows_written,
             result.table_rows, result.seconds)
    return result


INGEST_SCHEMA = "feed string, rows_read bigint, table_rows bigint, passed boolean, status string, all_passed boolean"


def ingest_feeds(spark: SparkSession, delivered: dict[str, DataFrame], raw_root: str) -> DataFrame:
    """Land every feed into ``<raw_root>/<feed>`` and reconcile row counts.

    A feed whose load raises is reported as an error and does not stop the
    others. ``passed`` is true when the load added as many rows as its new files
    hold; ``all_passed`` is the verdict over every feed.
    """
    def load(item):
        name, df = item
        try:
            result = land_feed(spark, df, name, f"{raw_root}/{name}")
            ok = result.reconciled
            return (name, result.rows_read, result.table_rows, ok, "passed" if ok else "failed")
        except Exception as err:  # a broken feed must not stop the others
            log.error("loading %s failed: %s", name, err)
            return (name, _safe_count(df), None, False, "error")

    # feeds are independent, so their loads run as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=max(1, len(delivered))) as pool:
        report = list(pool.map(load, delivered.items()))
    verdict = all(r[3] for r in report)
    for name, read, table, ok, status in report:
        log.info("feed %-17s read %s table %s %s", name, read, table, status)
    log.info("ingest verdict: %s", "passed" if verdict else "failed")
    return spark.createDataFrame([r + (verdict,) for r in report], INGEST_SCHEMA)


def _safe_count(df: DataFrame) -> int | None:
    try:
        return df.count()
    except Exception:
        return None


def reconcile_row_counts(delivered: dict[str, DataFrame], raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Delivered rows against raw table rows per table, with the absolute gap.

    Both counts come from one aggregation over a union of the two sides,
    so no table is counted on the driver.
    """
    parts = []
    for name, df in delivered.items():
        parts.append(df.select(F.lit(name).alias("table"), F.lit(1).alias("d"), F.lit(0).alias("r")))
        parts.append(raw_tables[name].select(F.lit(name).alias("table"), F.lit(0).alias("d"), F.lit(1).alias("r")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table").agg(
        F.sum("d").cast("long").alias("delivered_rows"), F.sum("r").cast("long").alias("table_rows")
    )
    gap = F.abs(F.col("delivered_rows") - F.col("table_rows"))
    return counts.select("table", "delivered_rows", "table_rows", gap.alias("gap"), (gap == 0).alias("passed"))
