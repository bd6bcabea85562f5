"""Divergences between sources against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopledger.llm import source_audit
from shopledger.llm.source_audit import billionths, source_divergences

DOCUMENTS = "doc_id long, text string, lang string, source string, term string, value string"


def plain_divergences(rows, least_docs, most_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    part = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, used in docs.items():
        kept = [t for t, n in used.items() if n >= least_docs]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        shares = lambda c: [1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept]
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(map(part, p[s], p[o])), o.encode()) for o in sources if o != s)
            terms = sorted((-part(a, b), t.encode()) for a, b, t in zip(p[s], q, kept) if sources[s][t] and a > b)
            for name, found in ("pair", pairs), ("term", terms[:most_terms]):
                yield from ((lang, s, name, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("small_steps", [False, True])
def test_divergences_match_plain_counting(spark, monkeypatch, small_steps):
    rng = random.Random(5)
    words = ["River", "stone", "Étude", "étude", "x1y", "don't", "naïve", "🎉", "the", "THE"] + [f"w{'abcdefgh'[i]}" for i in range(8)]
    rows = [(i, " ".join(rng.choices(words[:rng.randrange(2, 18)], k=rng.randrange(1, 30))), rng.choice(["en", "de", None]),
             rng.choice(["a", "a", "a", "b", "", "c"]), "x", "y") for i in range(300)]
    rows += [(1, None, "en", "silent", "x", "y"), (2, "", "fr", "only", "x", "y"), (3, "river " * 50000, "en", "b", "x", "y"), (3, "river", "en", "b", "x", "y")]
    if small_steps:  # several slices, merges, shards and blocks
        for name, value in {"SHARD_ROWS": 20, "BLOCK_CELLS": 8}.items():
            monkeypatch.setattr(source_audit, name, value)
    found = source_divergences(spark.createDataFrame(rows, DOCUMENTS).repartition(3), least_docs=5, most_terms=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergences(rows, 5, 4))


def test_shares_are_exact():
    counts = [0, 1, 7, 10**12 + 3, 4 * 10**15]
    total = 4 * 10**15 + 1
    assert billionths(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * c // total for c in counts]


def test_no_documents(spark):
    assert source_divergences(spark.createDataFrame([], DOCUMENTS)).collect() == []
