"""What Python workers keep of a tokenizer between tasks."""

from __future__ import annotations

import gc
import os

import pyarrow as pa

from shopledger.llm import bpe


def test_workers_keep_no_tables_of_earlier_runs(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(8)], "doc_id long, text string").repartition(4)
    for _ in range(3):
        found = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
        assert len(found) == 8

    def held(batches):
        rows = sum(batch.num_rows for batch in batches)
        gc.collect()
        yield pa.RecordBatch.from_pydict({"rows": [rows], "codecs": [sum(isinstance(o, bpe.Codec) for o in gc.get_objects())]})

    left = spark.range(0, 40, 1, 4).mapInArrow(held, "rows long, codecs long").collect()
    assert sum(r.rows for r in left) == 40 and not any(r.codecs for r in left)
