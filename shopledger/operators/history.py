"""Which version of a row counted when.

A table that keeps every delivered version can be read as of any earlier load. Instead
of deduplicating it anew for each date, one pass finds, per version, the periods
in which it was the one that counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.feeds import LOADED_AT, ROW_HASH, SOURCE_FILE

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def version_periods(rows: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """The versions that ever count, each with its first period and the one in which another took over (NULL: none).

    In a period, of all rows of a key up to then, the one with the greatest row hash
    counts; equal ones by load time, then file. ``period`` is any column that orders
    the loads. NULL keys form one group. All steps share one shuffle by key.
    """
    version = F.struct(ROW_HASH, LOADED_AT, SOURCE_FILE)
    so_far = Window.partitionBy(*keys).orderBy(period)  # with all rows of the same period
    best = rows.withColumn("__best", F.max(version).over(so_far)).where(version.eqNullSafe(F.col("__best")))
    copies = Window.partitionBy(*keys, period).orderBy(period)
    once = best.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").drop("__best", "__copy")
    return once.withColumns({VALID_FROM: F.col(period), VALID_TO: F.lead(period).over(so_far)})


#: Bounds of whole-number periods: before the first load, and after any.
BEGINNING, FOREVER = 0, 1 << 30


def shared_periods(start: Column, end: Column) -> Column:
    """Whether a row that counts from ``start`` until ``end`` (exclusive) ever counts together with this one."""
    return (F.col(VALID_FROM) < end) & (start < F.col(VALID_TO))


def join_versions(rows: DataFrame, other: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join the versions of two tables that count at the same time; the result counts as long as both do.

    For a left join, ``other`` must come from ``with_gaps``, so that a row also shows when it had no match.
    """
    side = other.withColumnsRenamed({VALID_FROM: "__from", VALID_TO: "__to"})
    joined = rows.join(side, on & shared_periods(F.col("__from"), F.col("__to")), how)
    return joined.withColumns({
        VALID_FROM: F.greatest(VALID_FROM, "__from"), VALID_TO: F.least(VALID_TO, "__to")}).drop("__from", "__to")


def with_gaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` and, for each period in which a key has none that counts, one with NULL in all other columns."""
    edges = rows.select(*keys, F.inline(F.array(
        F.struct(F.col(VALID_FROM).alias("__at"), F.lit(1).alias("__n")),
        F.struct(F.col(VALID_TO).alias("__at"), F.lit(-1).alias("__n")),
    ))).groupBy(*keys, "__at").agg(F.sum("__n").alias("__n"))
    in_turn = Window.partitionBy(*keys).orderBy("__at")
    at = edges.select(
        *keys, "__at", F.sum("__n").over(in_turn).alias("__held"), F.lag("__at").over(in_turn).alias("__last"),
        F.lead("__at", 1, FOREVER).over(in_turn).alias("__next"))
    before = at.where("__last IS NULL").select(*keys, F.lit(BEGINNING).alias(VALID_FROM), F.col("__at").alias(VALID_TO))
    between = at.where((F.col("__held") == 0) & (F.col("__at") < FOREVER)).select(
        *keys, F.col("__at").alias(VALID_FROM), F.col("__next").alias(VALID_TO))
    return rows.unionByName(before.unionByName(between), allowMissingColumns=True)
