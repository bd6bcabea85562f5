"""Which numbers are left to the span classifier. All numbers are made up for the test."""

from __future__ import annotations

from shopledger.llm.personal_data import with_spans


def test_wrong_check_digits_are_candidates_with_and_without_separators(spark):
    texts = ["card 4111111111111111", "card 4111111111111112", "card 4111 1111 1111 1112", "id x4111111111111112", "41111111111111120", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: ([s.found for s in r.base], [s.found for s in r.loose]) for r in with_spans(docs).collect()}
    assert found == {
        0: (["4111111111111111"], []), 1: ([], ["4111111111111112"]), 2: ([], ["4111 1111 1111 1112"]),
        3: ([], []), 4: ([], []), 5: ([], [])}
