"""Column expressions: null tokens, row hash, strict casts, lenient parses, money."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from shopledger.functions import casts
from shopledger.functions.dates import effective_date
from shopledger.functions.money import to_usd
from shopledger.functions.text import null_token, row_hash


def test_null_tokens_are_exact_and_case_sensitive(spark):
    rows = [("",), ("null",), ("none",), ("NULL",), (" null",), ("None",), (None,), ("x",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(null_token("v")).collect()]
    assert got == [None, None, None, "NULL", " null", "None", None, "x"]


def test_row_hash_matches_hashlib(spark):
    rows = [("a", None, "c"), ("", "b", "ü|x")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    got = [r[0] for r in df.select(row_hash(["x", "y", "z"])).collect()]
    want = [
        hashlib.md5("||".join(v if v is not None else "" for v in r).encode()).hexdigest() for r in rows
    ]
    assert got == want


def test_strict_double_and_whole(spark):
    df = spark.createDataFrame([("12.5",), ("-3",), ("2.5",), ("-2.5",), (None,), ("1e2",)], "v string")
    assert [r[0] for r in df.select(casts.strict_double("v")).collect()] == [12.5, -3.0, 2.5, -2.5, None, 100.0]
    assert [r[0] for r in df.select(casts.strict_whole("v")).collect()] == [13, -3, 3, -3, None, 100]


@pytest.mark.parametrize("kind,bad", [
    ("double", "n/a"), ("whole", "two"), ("timestamp", "02/05/2024"), ("timestamp", "2024-1-5 10:00:00"),
    ("date", "2024/01/05"), ("boolean", "maybe"),
])
def test_strict_casts_fail_the_job_on_bad_text(spark, kind, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception, match="strict cast"):
        df.select(casts.strict("v", kind)).collect()
    assert df.select(casts.is_ok("v", kind)).first()[0] is False


def test_strict_timestamp_date_and_boolean(spark):
    df = spark.createDataFrame([("2024-03-05 10:11:12", "2024-3-5", " Yes")], "t string, d string, b string")
    row = df.select(casts.strict_timestamp("t"), casts.strict_date("d"), casts.strict_boolean("b")).first()
    assert row[0] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert row[1] == dt.date(2024, 3, 5)
    assert row[2] is True
    words = ["true", "T", "yes", "y", "1", "ON", "false", "f", "No", "n", "0", "off"]
    df = spark.createDataFrame([(w,) for w in words], "b string")
    assert [r[0] for r in df.select(casts.strict_boolean("b")).collect()] == [True] * 6 + [False] * 6


def test_lenient_parse_takes_one_or_two_digits_trims_and_rejects(spark):
    rows = [
        ("03-02-2023 09:00:00",), ("3-2-2023 9:0:0",), ("  12-31-2023 23:59:59 ",),
        ("2023-03-02 09:00:00",), ("02-30-2023 10:00:00",), ("13-01-2023 10:00:00",), (None,), ("",),
    ]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(casts.lenient_timestamp("v", "M-d-yyyy H:m:s")).collect()]
    assert got == [
        dt.datetime(2023, 3, 2, 9), dt.datetime(2023, 3, 2, 9), dt.datetime(2023, 12, 31, 23, 59, 59),
        None, None, None, None, None,
    ]
    df = spark.createDataFrame([("30-07-2023 14:05",), ("07/30/2023 14:05",)], "v string")
    got = [r[0] for r in df.select(casts.lenient_timestamp("v", "d-M-yyyy H:m")).collect()]
    assert got == [dt.datetime(2023, 7, 30, 14, 5), None]


def test_effective_date_is_not_greatest(spark):
    a, b = dt.datetime(2023, 3, 1, 10), dt.datetime(2023, 3, 2, 9)
    df = spark.createDataFrame([(a, b), (b, a), (None, b), (a, None)], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(effective_date(F.col("a"), F.col("b"))).collect()]
    assert got == [dt.date(2023, 3, 2), dt.date(2023, 3, 2), dt.date(2023, 3, 2), None]


def test_to_usd_rules(spark):
    rows = [(10.0, "USD", None), (10.0, "EUR", None), (10.0, "EUR", 0.0), (10.0, "EUR", 0.8),
            (1.005, "EUR", 1.0), (10.0, None, 0.8), (10.0, "usd", None)]
    df = spark.createDataFrame(rows, "a double, c string, r double")
    got = [r[0] for r in df.select(to_usd(F.col("a"), F.col("c"), F.col("r"))).collect()]
    assert got == [10.0, None, None, 12.5, 1.0, 12.5, None]
