"""Keyed upsert into a table stored in hash buckets.

Parquet files cannot be updated in place, so an upsert writes new files. It writes
only the buckets that hold a new or changed key, and all of them become valid in
one step; the other buckets keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.session import settled
from shopledger.sources.partitions import PartitionedTable


class SourceKeyError(ValueError):
    """The upsert source has NULL or repeated keys."""


def merge_upsert(target: DataFrame | None, source: DataFrame, key: str, update_columns: Sequence[str]) -> DataFrame:
    """Insert new keys whole; for known keys replace only ``update_columns``.

    An incoming NULL overwrites a stored value; no row is deleted. One full
    outer join on the key with presence flags, so each side is shuffled once.
    The caller guarantees unique, non-NULL source keys (see ``check_source_keys``).
    """
    if target is None:
        return source
    columns = target.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in columns], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in columns], F.lit(True).alias("s__present"))
    joined = t.join(s, F.col(f"t__{key}") == F.col(f"s__{key}"), "full_outer")
    in_source = F.coalesce(F.col("s__present"), F.lit(False))
    in_target = F.coalesce(F.col("t__present"), F.lit(False))
    out = []
    for c in columns:
        if c in update_columns:
            out.append(F.when(in_source, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c))
        else:
            out.append(F.when(in_target, F.col(f"t__{c}")).otherwise(F.col(f"s__{c}")).alias(c))
    return joined.select(*out)


def check_source_keys(source: DataFrame, key: str) -> None:
    """Raise ``SourceKeyError`` when a source key is NULL or repeated."""
    bad = (
        source.groupBy(key).count()
        .where(F.col(key).isNull() | (F.col("count") > 1))
        .limit(1).collect()
    )
    if bad:
        raise SourceKeyError(f"upsert source key {key!r} is NULL or repeated: {bad[0][key]!r}")


BUCKET = "bucket"
LEAST_BUCKETS = 32
BUCKET_ROWS = 1_000_000


def bucketed_table(spark: SparkSession, path: str, schema: T.StructType) -> PartitionedTable:
    """The table of ``schema`` under ``path``, stored in hash buckets of its key."""
    return PartitionedTable(spark, path, T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())]), BUCKET)


def upsert(table: PartitionedTable, source: DataFrame, key: str, update_columns: Sequence[str]) -> DataFrame:
    """Merge ``source`` into the table as ``merge_upsert`` does and return the table without its bucket column.

    The first upsert fixes the number of buckets, by the number of its rows; the
    table's tag keeps it. Without a new or changed key nothing is written.
    """
    check_source_keys(source, key)
    buckets = int(table.tag() or max(LEAST_BUCKETS, source.count() // BUCKET_ROWS))
    columns = [c for c in table.schema.fieldNames() if c != BUCKET]
    held = table.read().select(F.col(key).alias("__held"), F.struct(*update_columns).alias("__values"))
    found = source.select(*columns, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)).join(
        held, F.col(key) == F.col("__held"), "left")
    known = F.col("__held").isNotNull()
    changed = settled(found.where(~known | ~F.struct(*update_columns).eqNullSafe(F.col("__values"))).select(
        *columns, BUCKET, known.cast("int").alias("known")), "upsert")
    counts = changed.groupBy(BUCKET).agg(F.sum("known").alias("updated"), F.count("*").alias("rows")).collect()
    changes = {str(r[BUCKET]): (r.updated, r.rows) for r in counts}
    if changes:
        target = table.read(changes)
        merged = merge_upsert(target, changed.drop("known"), key, [*update_columns, BUCKET])
        table.publish(merged.repartition(BUCKET), str(buckets), changes, changes)
    return table.read().select(*columns)
