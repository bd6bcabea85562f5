"""Every stage from documents to token ids, and all of them together, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopledger.llm import personal_data

WORDS = "river stone light quiet morning paper garden window silver road winter house early letter music field".split()
COLUMNS = "doc_id long, text string, row_key string, row string, same int, spans string, base int, loose string"
CLASHING = ("key", "whole", 1, "none", 2, None)
FILTERS = [s for s in corpus_pipeline.STAGES if s[0] != "tokens"]


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def table(spark, rows):
    """Documents beside columns whose names clash with those that the stages work with."""
    return spark.createDataFrame([(*r, *CLASHING) for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents of every kind, their labels and a benchmark; returns it with the texts that should stay."""
    bad, item = "grumblefrotz", prose(9000, 30)  # an invented insult, an invented test item
    clean = {k: prose(k, 90) for k in range(1, 120)}
    toxic = {k: f"{prose(k, 60)} {bad} {prose(k + 500, 30)}" for k in range(200, 260)}
    copies = {300 + k: clean[k] for k in range(1, 20)}
    leaks = {400: f"{prose(400, 40)} {item} {prose(401, 40)}"}
    private = {500: f"{prose(500, 60)} jo@example.org {prose(501, 30)}"}  # a made-up address
    odd = [(600, ""), (1, clean[1]), (None, prose(601, 90))]  # (1, ...) repeats a whole row
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [*(clean | toxic | copies | leaks | private).items(), *odd]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k in toxic)) for k in [*clean, *toxic] if k % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = [*clean.items(), (500, private[500].replace("jo@example.org", "[EMAIL]")), (600, ""), odd[2]]
    return folder, kept


def test_all_stages_together(spark, corpus):
    folder, kept = corpus
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_padding()
    library.no_truncation()
    digest = lambda ids: hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    want = [(str(i), digest(library.encode(t, add_special_tokens=False).ids)) for i, t in kept]
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted((str(r.doc_id), hashlib.sha256(r.ids).hexdigest()) for r in found) == sorted(want)


def test_clashing_columns_keep_their_values(spark, corpus):
    docs = table(spark, [(1, prose(1, 40)), (2, "write to jo@example.org"), (2, "write to jo@example.org"), (3, None)])
    for name, stage in FILTERS:
        left = stage(spark, docs, corpus[0])
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert {r.doc_id for r in rows} == {1, 2, 3} and all(r[2:] == CLASHING for r in rows), name
        assert len(rows) == (3 if name == "near duplicates" else 4), name
    masked = personal_data.mask_spans(docs, personal_data.SpanModel()).where("doc_id = 2").first()
    assert masked.text == "write to [EMAIL]"


def test_no_documents(spark, corpus):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), corpus[0]).count() == 0, name
