"""Licence scans: standing phrases against a plain search, and rules that resolve overlaps. All texts are made up."""

from __future__ import annotations

import random
import re

from shopledger.llm.licenses import MOST_WORDS, PHRASES, license_scan, license_spans, rules


def documents(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, labels string, words string")


def plain_search(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in found}))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    words = ["GNU", "General", "public", "license", "Apache", "cc", "BY", "mit", "MİT", "licensé", "é", "7"]
    mixed = ["".join(w + rng.choice([" ", "-", ", ", "\n\x00", "_"]) for w in rng.choices(words, k=40)) for _ in range(300)]
    texts = [None, "", " .,\n", "word", "mit license " * 5000, "MIT License", " mit license", *mixed]
    found = {r.doc_id: tuple(r)[1:6] for r in license_scan(documents(spark, texts)).collect()}
    assert found == {i: plain_search(t) for i, t in enumerate(texts)}


def test_rules_and_overlaps(spark):
    cases = {
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
        "Licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and": "mit",
        "GNU Lesser General Public License v2.1 or later": "lgpl-2.1-or-later",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Mozilla Public License 2.0 and the Boost Software License": "bsl-1.0,mpl-2.0",
        "a license to drive, an apache helicopter, the common public and the domain of science": "",
    }
    rows = license_scan(documents(spark, list(cases))).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(cases.values()))
    assert all((r.score > 0) == bool(r.labels) and r.score <= 1 for r in rows)


def test_what_lies_inside_another_detection_goes(spark):
    text = "see: licensed under the Apache License, Version 2.0, or the MIT license"
    assert [tuple(r)[1:4] for r in license_spans(documents(spark, [text])).collect()] == [(1, 9, "apache-2.0"), (11, 13, "mit")]


def test_rules_keep_their_bounds():
    assert len(rules()) > 300
    for keyword, pattern, _, _ in rules():
        assert keyword in pattern and pattern.count(" ") < MOST_WORDS and not re.search(r"[*+{]", pattern)


def test_no_documents(spark):
    assert license_scan(documents(spark, [])).collect() == []
