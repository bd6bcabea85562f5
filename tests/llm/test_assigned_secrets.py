"""Assigned secrets of any length and with any characters are found."""

from __future__ import annotations

import hashlib

from shopledger.llm import secrets


def test_short_and_broken_up_values_reach_the_forest(spark):
    # made-up passwords, keys and digests
    key = hashlib.sha1(b"1").hexdigest()
    texts = ["é my password = hunter2, ok", "DB_PASSWORD='p.q!r@s$t' x", '{"api_key": "onlyletters"}', f"token={key}.",
             f"pwd: {key}!9 end", "no secret here", f"see commit {key}", None, "password = "]
    expected = [(0, "hunter2"), (1, "p.q!r@s$t"), (2, "onlyletters"), (3, key), (4, f"{key}!9"), (6, key)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.secret_candidates(docs).collect()
    assert sorted((r.doc_id, r.found) for r in found) == expected
    assert all(texts[r.doc_id][r.start:r.end] == r.found for r in found)
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(digest(i), "the password=" if i % 2 else "see commit ", " end", i % 2) for i in range(60)]
    forest = secrets.fit_forest(spark.createDataFrame(rows, "found string, before string, after string, label int"))
    assert {r.doc_id for r in secrets.secrets(docs, forest).collect()} >= {0, 1, 2, 3, 4}
