"""Column checks that report failures instead of failing the job.

A check names a table, a column and a kind:

* ``unique``: failures are the distinct non-NULL values found on more than one row;
* ``not_null``: failures are the rows whose column is NULL;
* ``accepted_values``: failures are the distinct non-NULL values outside the list;
* ``non_negative``: failures are the rows whose value is below 0 (NULL passes).

``check_report`` evaluates every check of a table in one aggregation (plus one
grouping per ``unique`` column) and returns one row per check:
``table, column_name, check, failures, passed``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table", "column_name", "check", "failures", "passed")


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    values: tuple[str, ...] = field(default=())


def offending(check: Check) -> Column:
    """Predicate of a failing row for the row-level kinds."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "non_negative":
        return c < 0
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    raise ValueError(check.kind)


def _failure_count(check: Check) -> Column:
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(offending(check), F.col(check.column)))
    return F.count_if(offending(check))


def check_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    parts: list[DataFrame] = []
    for table, df in tables.items():
        mine = [c for c in checks if c.table == table]
        row_checks = [c for c in mine if c.kind != "unique"]
        if row_checks:
            counts = df.agg(*[_failure_count(c).alias(f"f{i}") for i, c in enumerate(row_checks)])
            pairs = [
                F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check"),
                         F.col(f"f{i}").cast("long").alias("failures"))
                for i, c in enumerate(row_checks)
            ]
            parts.append(
                counts.select(F.explode(F.array(*pairs)).alias("r")).select(
                    F.lit(table).alias("table"), "r.column_name", "r.check", "r.failures"
                )
            )
        for c in (c for c in mine if c.kind == "unique"):
            repeated = (
                df.where(F.col(c.column).isNotNull())
                .groupBy(c.column).count()
                .where(F.col("count") > 1)
                .agg(F.count("*").cast("long").alias("failures"))
            )
            parts.append(repeated.select(
                F.lit(table).alias("table"), F.lit(c.column).alias("column_name"),
                F.lit("unique").alias("check"), "failures",
            ))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def offending_values(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per accepted-values check and offending value, with its row count."""
    parts = []
    for c in checks:
        df = tables[c.table]
        parts.append(
            df.where(offending(c)).groupBy(F.col(c.column).alias("value")).count().select(
                F.lit(c.table).alias("table"), F.lit(c.column).alias("column_name"), "value",
                F.col("count").alias("occurrences"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
