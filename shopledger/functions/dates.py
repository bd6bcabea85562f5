"""Date expressions: effective dates and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_date(a: Column, b: Column) -> Column:
    """Date of ``a`` when ``a >= b`` holds, otherwise date of ``b``.

    Unlike ``greatest``, a NULL ``b`` gives NULL (the comparison is unknown,
    so ``b`` is taken) while a NULL ``a`` gives ``b``'s date.
    """
    return F.when(a >= b, a).otherwise(b).cast("date")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def calendar_buckets(d: Column, prefix: str) -> list[Column]:
    """``<prefix>_date``, ``<prefix>_month`` and ``<prefix>_quarter`` columns."""
    return [
        d.alias(f"{prefix}_date"),
        month_start(d).alias(f"{prefix}_month"),
        quarter_start(d).alias(f"{prefix}_quarter"),
    ]
