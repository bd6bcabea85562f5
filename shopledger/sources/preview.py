"""Preview a delivery: each column's inferred type and a repeatable first five rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.feeds import LOADED_AT, SOURCE_FILE, Feed
from shopledger.functions.casts import ok_sql
from shopledger.functions.sql import expr, ident

PREVIEW_ROWS = 5

# Candidate types, narrowest first; a column takes the first that every value passes.
TYPE_TESTS = (
    ("bigint", lambda c: ok_sql(c, "whole") + f" AND NOT {c} RLIKE '[.eE]'"),
    ("double", lambda c: ok_sql(c, "double")),
    ("boolean", lambda c: ok_sql(c, "boolean")),
    ("date", lambda c: ok_sql(c, "date")),
    ("timestamp", lambda c: ok_sql(c, "timestamp")),
)


def preview_feed(df: DataFrame, feed: Feed, rows: int = PREVIEW_ROWS) -> DataFrame:
    """One row per column: position, inferred type, non-NULL count and first values.

    Types come from one aggregation counting, per column and candidate type,
    the non-NULL values that do not fit. The first rows are the earliest
    loaded, ordered by load time, file and then every field, so they repeat
    from run to run.
    """
    columns = list(feed.columns)
    misfits = []
    for c in columns:
        q = ident(c)
        misfits.append(F.count(F.col(c)).alias(f"{c}__n"))
        for name, test in TYPE_TESTS:
            misfits.append(expr(f"count_if({q} IS NOT NULL AND NOT coalesce({test(q)}, false))").alias(f"{c}__{name}"))
    stats = df.agg(*misfits)
    first = df.orderBy(LOADED_AT, SOURCE_FILE, *columns).limit(rows)
    samples = first.agg(*[F.collect_list(F.coalesce(F.col(c), F.lit("NULL"))).alias(f"{c}__first") for c in columns])
    described = []
    for i, c in enumerate(columns):
        inferred = reduce(
            lambda acc, t: acc.when(F.col(f"{c}__{t[0]}") == 0, F.lit(t[0])),
            TYPE_TESTS,
            F.when(F.col(f"{c}__n") == 0, F.lit("string")),
        ).otherwise(F.lit("string"))
        described.append(F.struct(
            F.lit(feed.name).alias("feed"), F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
            inferred.alias("inferred_type"), F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__first").alias("first_values"),
        ))
    return stats.join(F.broadcast(samples)).select(F.inline(F.array(*described)))  # one row on each side
