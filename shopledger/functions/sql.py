"""Helpers for writing column expressions as Spark SQL text.

An expression written as SQL text crosses from Python to the JVM in one
call, however large it is; built from ``Column`` pieces it costs one call per
piece. The landing and staging expressions are large and are built for every
job, so they are written as SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw_text(pattern: str) -> str:
    """A raw SQL string literal (no escape processing), for regular expressions."""
    if "'" in pattern:
        raise ValueError("pattern may not contain a single quote")
    return f"r'{pattern}'"


def text_list(values) -> str:
    return ", ".join(text(v) for v in values)


def expr(sql: str) -> Column:
    return F.expr(sql)
