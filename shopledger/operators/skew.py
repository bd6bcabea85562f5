"""Left lookups whose frequent keys never gather in one task.

A shuffled join sends all rows of a key to one task, and all rows without a key
to another. Here the most frequent keys are looked up through a broadcast of at most
``FREQUENT_KEYS`` lookup rows; what remains is joined by shuffling, with the rows that
are already settled spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys looked up by broadcast. Any other key holds less than one row in this many.
FREQUENT_KEYS = 1000
SPREAD = 1 << 20


def frequent_keys(rows: DataFrame, key: str, most: int = FREQUENT_KEYS) -> DataFrame:
    """The ``most`` most frequent non-NULL keys; ties go to the smaller key."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return counts.orderBy(F.desc("count"), key).limit(most).select(key)


def lookup_left(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str,
    counted: DataFrame | None = None, most: int = FREQUENT_KEYS,
) -> DataFrame:
    """Add the columns of ``lookup`` (one row per ``key``) to ``rows``, NULL where it has no such key.

    ``spread_by`` names a column of ``rows`` with many values; rows that need no
    shuffled lookup are dealt out by it. ``counted`` may name a cheaper table that
    holds the same frequent keys, such as the raw table behind ``rows``.
    """
    frequent = F.broadcast(frequent_keys(rows if counted is None else counted, key, most))
    added = [c for c in lookup.columns if c != key]
    found = F.struct(*added)
    hot = lookup.join(frequent, key, "left_semi").select(F.col(key).alias("__hot"), found.alias("__hot_row"))
    cold = lookup.select(F.col(key).alias("__cold"), F.lit(0).alias("__place"), found.alias("__cold_row"))
    settled = F.col("__hot").isNotNull() | F.col(key).isNull()
    once = rows.join(F.broadcast(hot), F.col(key) == F.col("__hot"), "left").withColumns({
        "__rest": F.when(~settled, F.col(key)),
        "__turn": F.when(settled, 1 + F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")).otherwise(0),
    })
    both = once.join(cold, (F.col("__rest") == F.col("__cold")) & (F.col("__turn") == F.col("__place")), "left")
    row = F.coalesce("__hot_row", "__cold_row")
    return both.select(*[F.col(c) for c in rows.columns], *[row[c].alias(c) for c in added])
