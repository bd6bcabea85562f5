"""Strict casts, which fail the job on bad text, and lenient parses, which give NULL.

Strict rules:
  * numbers: decimal text (optionally signed, with exponent) to double;
  * whole numbers: the same text rounded half away from zero to a long;
  * timestamps: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd';
  * dates: 'yyyy-M-d' with one- or two-digit month and day;
  * flags: after trimming and ignoring case, true/t/yes/y/1/on or
    false/f/no/n/0/off.
NULL stays NULL. Each strict cast has a matching ``*_ok`` predicate, so bad
values can be listed and quarantined before a build instead of failing it.

Lenient parses trim the text, match a fixed layout whose one-letter fields
take one or two digits, and give NULL when the text does not match or names
an impossible time.

All functions take a column name and return a ``Column``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column

from shopledger.functions.sql import expr, ident, raw_text, text, text_list

NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"

# Flag words accepted by the strict boolean cast, after trim and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1", "on")
FALSE_WORDS = ("false", "f", "no", "n", "0", "off")

# Per kind: SQL test that non-NULL text is acceptable, and SQL of its value;
# @C stands for the text being cast.
_RULES = {
    "double": (f"@C RLIKE {raw_text(NUMBER_PATTERN)} AND try_cast(@C AS DOUBLE) IS NOT NULL",
               "try_cast(@C AS DOUBLE)"),
    "whole": (f"@C RLIKE {raw_text(NUMBER_PATTERN)} AND try_cast(try_cast(@C AS DECIMAL(38, 0)) AS BIGINT) IS NOT NULL",
              "try_cast(try_cast(@C AS DECIMAL(38, 0)) AS BIGINT)"),
    "timestamp": (f"@C RLIKE {raw_text(TIMESTAMP_PATTERN)} AND try_cast(@C AS TIMESTAMP_NTZ) IS NOT NULL",
                  "try_cast(@C AS TIMESTAMP_NTZ)"),
    "date": (f"@C RLIKE {raw_text(DATE_PATTERN)} AND try_cast(@C AS DATE) IS NOT NULL",
             "try_cast(@C AS DATE)"),
    "boolean": (f"lower(trim(@C)) IN ({text_list(TRUE_WORDS + FALSE_WORDS)})",
                f"lower(trim(@C)) IN ({text_list(TRUE_WORDS)})"),
}
KINDS = tuple(_RULES)


def ok_sql(c: str, kind: str) -> str:
    """SQL predicate: the text ``c`` (an SQL expression) passes the strict rule."""
    return "(" + _RULES[kind][0].replace("@C", c) + ")"


def strict_sql(c: str, kind: str, label: str) -> str:
    test, value = _RULES[kind]
    message = text(f"strict cast of {label} to {kind} failed on: ")
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN {test.replace("@C", c)} THEN {value.replace("@C", c)} "
        f"ELSE raise_error(concat({message}, {c})) END"
    )


def is_ok(name: str, kind: str) -> Column:
    return expr(ok_sql(ident(name), kind))


def strict(name: str, kind: str) -> Column:
    return expr(strict_sql(ident(name), kind, name))


def strict_double(name: str) -> Column:
    return strict(name, "double")


def strict_whole(name: str) -> Column:
    """Whole number; '2.5' gives 3 and '-2.5' gives -3."""
    return strict(name, "whole")


def strict_timestamp(name: str) -> Column:
    return strict(name, "timestamp")


def strict_date(name: str) -> Column:
    return strict(name, "date")


def strict_boolean(name: str) -> Column:
    return strict(name, "boolean")


_FIELD = re.compile(r"y{4}|M|d|H|m|s")
_PARTS = {"yyyy": "year", "M": "month", "d": "day", "H": "hour", "m": "minute", "s": "second"}


def _layout_regex(layout: str) -> tuple[str, list[str]]:
    """Regex with one group per field of a layout such as 'M-d-yyyy H:m:s'."""
    regex, order, pos = "^", [], 0
    for m in _FIELD.finditer(layout):
        regex += re.escape(layout[pos:m.start()])
        regex += r"(\d{4})" if m.group() == "yyyy" else r"(\d{1,2})"
        order.append(_PARTS[m.group()])
        pos = m.end()
    regex += re.escape(layout[pos:]) + "$"
    return regex, order


def lenient_timestamp_sql(c: str, layout: str) -> str:
    regex, order = _layout_regex(layout)
    trimmed = f"trim({c})"
    pattern = raw_text(regex)
    part = {
        name: f"try_cast(regexp_extract({trimmed}, {pattern}, {i + 1}) AS INT)" for i, name in enumerate(order)
    }
    args = ", ".join(part.get(p, "0") for p in ("year", "month", "day", "hour", "minute", "second"))
    return f"CASE WHEN {trimmed} RLIKE {pattern} THEN try_make_timestamp_ntz({args}) END"


def lenient_timestamp(name: str, layout: str) -> Column:
    """Parse trimmed text in ``layout``; NULL when it does not match or is impossible."""
    return expr(lenient_timestamp_sql(ident(name), layout))
