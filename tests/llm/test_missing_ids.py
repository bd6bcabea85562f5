"""Documents without an id, or with a repeated one, are treated like all others."""

from __future__ import annotations

import random

import corpus_pipeline
from shopledger.llm import repeats


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(size))


def test_repeats_go_from_documents_without_an_id(spark):
    shared = prose(1, 60)
    texts = [f"{prose(k, 30)} {k}[{shared}]{k} {prose(k + 50, 30)}" for k in range(2, 6)] + [prose(9, 90)]
    docs = spark.createDataFrame(list(zip([None, None, 3, 3, None], texts)), "doc_id long, text string")
    found = {(r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    cut = lambda t: t.replace(f"[{shared}]", "").encode()
    assert found == {(i, len(t), cut(t)) for i, t in zip([None, None, 3, 3, None], texts)}


def test_stages_keep_and_drop_documents_without_an_id(spark, tmp_path):
    copied, nameless, clean, item = prose(1, 80), prose(2, 80), prose(3, 80), prose(4, 40)
    rows = [(None, copied), (5, copied), (None, nameless), (None, nameless), (None, clean), (None, f"{item} end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    order = lambda rows: sorted(rows, key=str)
    single = [(5, copied), (None, nameless), (None, clean), (None, f"{item} end"), (None, None)]
    assert order(map(tuple, kept.collect())) == order(single)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert order(map(tuple, left.collect())) == order(r for r in single if r[1] != f"{item} end")
