"""Keep one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; NULL keys form one group.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key sends at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = "__version_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def keep_greatest_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the greatest ``_row_hash`` per key.

    Exact copies tie on the hash; the latest ``_loaded_at``, then the greatest
    ``_source_file``, breaks the tie so the result does not depend on order.
    """
    return keep_one_per_key(
        df, keys, [F.desc("_row_hash"), F.desc("_loaded_at"), F.desc("_source_file")]
    )
