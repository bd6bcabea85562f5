"""Customer dimension maintained by upsert, one run per load day.

Run ``d`` stages every raw customer row loaded on or before day ``d`` and
merges the result into the stored dimension: new customers are inserted
whole; for known ones only email, country and marketing opt-in change (an
incoming NULL overwrites); full name is never updated; nothing is deleted.

A customer changes on the days on which a version arrives that beats all earlier
ones. One job finds these changes for all pending days and stores them with
their day, so the snapshot of every day can be read (``dimension_as_of``) without
a full copy per day. A load counts once it is committed; a restart resumes from
the day after the last one, reads only the rows loaded since, and re-running
changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.feeds import LOADED_AT, ROW_HASH, SOURCE_FILE
from shopledger.functions.casts import strict_boolean
from shopledger.operators.dedup import keep_greatest_hash
from shopledger.operators.upsert import bucketed_table, upsert
from shopledger.plans.staging import stage_customers
from shopledger.plans.transforms import customer_rows
from shopledger.sources.commits import committed, part_path, write_part

DIMENSION_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
])
UPDATE_COLUMNS = ("email", "country", "marketing_opt_in")
LOAD_DAY = "load_day"
VERSION = (ROW_HASH, LOADED_AT, SOURCE_FILE)  # what decides between versions, in this order
CHANGE_SCHEMA = T.StructType([
    T.StructField(LOAD_DAY, T.DateType()), *DIMENSION_SCHEMA.fields,
    T.StructField(ROW_HASH, T.StringType()), T.StructField(LOADED_AT, T.TimestampNTZType()),
    T.StructField(SOURCE_FILE, T.StringType()),
])


def read_changes(spark: SparkSession, store_path: str) -> DataFrame:
    """Stored changes by load day; a row without a customer marks a day as applied."""
    paths = [part_path(store_path, part) for part in committed(spark, store_path)]
    return spark.read.schema(CHANGE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CHANGE_SCHEMA)


def snapshot_days(spark: SparkSession, store_path: str) -> DataFrame:
    """The load days applied so far, each of which can be read as a snapshot."""
    return read_changes(spark, store_path).where("customer_id IS NULL").select(LOAD_DAY)


def dimension_as_of(spark: SparkSession, store_path: str, day: dt.date | None = None) -> DataFrame:
    """The dimension after the run of ``day`` (default: the last run)."""
    changes = read_changes(spark, store_path).where("customer_id IS NOT NULL")
    if day:
        changes = changes.where(F.col(LOAD_DAY) <= F.lit(day))
    latest = F.max_by(F.struct(*UPDATE_COLUMNS), LOAD_DAY).alias("latest")
    first = F.min_by(F.struct("full_name"), LOAD_DAY).alias("first")
    return changes.groupBy("customer_id").agg(first, latest).select(
        "customer_id", "latest.email", "first.full_name", "latest.country", "latest.marketing_opt_in")


def customer_changes(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The versions in ``rows`` that beat every version of an earlier load day, there or in ``known``."""
    daily = keep_greatest_hash(rows, ["customer_id", LOAD_DAY]).withColumn("__new", F.lit(True))
    versions = daily.unionByName(known.select("customer_id", LOAD_DAY, *VERSION), allowMissingColumns=True)
    earlier = Window.partitionBy("customer_id").orderBy(LOAD_DAY).rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(*VERSION)).over(earlier)
    changed = versions.withColumn("__best", best).where(
        F.col("__new") & (F.col("__best").isNull() | (F.struct(*VERSION) > F.col("__best"))))
    return changed.withColumn("marketing_opt_in", strict_boolean("marketing_opt_in")).select(*CHANGE_SCHEMA.fieldNames())


def maintain_customer_dimension(
    spark: SparkSession, landed: DataFrame, store_path: str, until: dt.date | None = None
) -> DataFrame:
    """Apply every pending load day of ``landed`` raw customers to the stored dimension.

    Returns the dimension after the last run. Rows with a NULL key are rejected.
    """
    known = read_changes(spark, store_path)
    done = known.agg(F.max(LOAD_DAY)).first()[0]
    pending = landed.withColumn(LOAD_DAY, F.to_date(LOADED_AT)).where(F.col(LOAD_DAY).isNotNull())
    if done:
        pending = pending.where(F.col(LOAD_DAY) > F.lit(done))
    if until:
        pending = pending.where(F.col(LOAD_DAY) <= F.lit(until))
    if not pending.isEmpty():
        keyed = "customer_id IS NOT NULL"
        changes = customer_changes(pending.where(keyed), known.where(keyed))
        days = pending.select(LOAD_DAY).distinct()
        write_part(changes.unionByName(days, allowMissingColumns=True), store_path, uuid.uuid4().hex)
    return dimension_as_of(spark, store_path)


def upsert_customer_dimension(spark: SparkSession, landed: DataFrame, store_path: str) -> DataFrame:
    """One upsert run over every landed customer row, as a warehouse build does.

    The source is the staged table of all rows (one version per customer); it
    creates the dimension on the first run and later changes only the buckets of new and
    changed customers. Running it again with the same rows writes nothing.
    """
    known = landed.where(F.col("customer_id").isNotNull())
    return upsert(bucketed_table(spark, store_path, DIMENSION_SCHEMA), customer_rows(stage_customers(known)), "customer_id", UPDATE_COLUMNS)
