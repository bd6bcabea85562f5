"""Landing expressions: null tokens and the row hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from shopledger.functions.sql import expr, ident, text_list

# Field texts that a delivery uses for a missing value (exact, case-sensitive).
NULL_TOKENS = ("", "null", "none")

# Separator between fields inside the row hash.
HASH_SEPARATOR = "||"


def null_token_sql(name: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    c = f"CAST({ident(name)} AS STRING)"
    return f"CASE WHEN {c} IN ({text_list(tokens)}) THEN NULL ELSE {c} END"


def null_token(name: str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the text is one of the null tokens, else the text unchanged."""
    return expr(null_token_sql(name, tokens))


def row_hash_sql(field_sqls: Sequence[str]) -> str:
    parts = ", ".join(f"coalesce({f}, '')" for f in field_sqls)
    return f"md5(concat_ws('{HASH_SEPARATOR}', {parts}))"


def row_hash(columns: Sequence[str]) -> Column:
    """Lower-case hex MD5 of the named fields in order, NULL as '', joined by '||'."""
    return expr(row_hash_sql([ident(c) for c in columns]))
