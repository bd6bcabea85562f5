"""Raw feed tables: read, land (null tokens, lineage, row hash) and scan.

A delivered feed table has the feed's data columns as text plus
``_source_file`` and ``_loaded_at``. Landing turns null tokens into NULL and
adds ``_row_hash``; it is a narrow, shuffle-free projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.feeds import FEEDS, LOADED_AT, ROW_HASH, SOURCE_FILE, Feed
from shopledger.functions.sql import expr
from shopledger.functions.text import null_token_sql, row_hash_sql
from shopledger.session import table_path


def feed_schema(feed: Feed) -> T.StructType:
    """Schema of a delivered feed: text data columns, then lineage."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in feed.columns]
        + [T.StructField(SOURCE_FILE, T.StringType()), T.StructField(LOADED_AT, T.TimestampNTZType())]
    )


def read_feed(spark: SparkSession, root: str, feed: str | Feed) -> DataFrame:
    """Read a delivered feed table ``<root>/raw_<feed>.parquet``."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return spark.read.schema(feed_schema(feed)).parquet(table_path(root, feed.raw_table))


def land_rows(df: DataFrame, feed: str | Feed) -> DataFrame:
    """Land delivered rows: null tokens to NULL, lineage kept, row hash added.

    One output row per input row; repeated rows stay repeated.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    tokens = [null_token_sql(c) for c in feed.columns]
    return df.select(
        *[expr(t).alias(c) for c, t in zip(feed.columns, tokens)],
        F.col(SOURCE_FILE),
        F.col(LOADED_AT),
        expr(row_hash_sql(tokens)).alias(ROW_HASH),
    )


def landed_feed(spark: SparkSession, root: str, feed: str | Feed) -> DataFrame:
    """Read a delivered feed table and land it in one pass."""
    return land_rows(read_feed(spark, root, feed), feed)
