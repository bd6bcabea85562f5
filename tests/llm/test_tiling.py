"""Greedy string tiling leaves no match uncovered."""

from __future__ import annotations

import random

import numpy as np

from shopledger.llm.decontaminate import contaminated, tile


def test_no_free_match_remains():
    rng = random.Random(4)
    for _ in range(300):
        item = np.array(rng.choices(range(1, 20), k=42))  # words repeat, so a moved part can go on as in the item
        parts = [item[k:k + 6] for k in range(0, 42, 6)]
        rng.shuffle(parts)
        doc = np.concatenate(parts)
        left, free = item.copy(), doc.copy()
        for i, j, size in tile(item, doc, 5):
            assert (item[i:i + size] == doc[j:j + size]).all() and left[i:i + size].all() and free[j:j + size].all()
            left[i:i + size] = free[j:j + size] = 0
        rest = {tuple(left[k:k + 5].tolist()) for k in range(38) if left[k:k + 5].all()}
        assert not rest & {tuple(free[k:k + 5].tolist()) for k in range(38)}


def test_items_shorter_than_a_seed_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "Now: open sesame, please"), (2, "open the sesame"), (3, None), (4, "sesame open")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Open Sesame!"), (8, ""), (9, None)], "item_id long, text string")
    assert [tuple(r) for r in contaminated(docs, items).collect()] == [(1, 7, 1, 2, 1.0)]
