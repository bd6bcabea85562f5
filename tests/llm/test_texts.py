"""Training-data operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shopledger.llm import bpe, code_search, decontaminate, personal_data, quality, repeats, secrets, simhash, toxicity

WORDS = "river stone light quiet morning paper garden window silver road winter house early letter music field".split()


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def documents(spark, texts):
    """Texts numbered from 0, beside columns whose names clash with those of results."""
    rows = [(i, t, "x", -1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, score double")


LONG = prose(1, 4000)
ODD = [None, "", " \n", LONG, LONG, prose(2, 60), prose(2, 60) + " end", "é🎉\x1c  a", "word"]


def test_fingerprints_and_components_match_brute_force(spark):
    texts = ODD + [prose(2, 60).replace("stone", "stones", k) for k in range(4)] + [prose(k, 30) for k in range(20, 60)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = []
    for text in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    assert [found[i].fp % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group


@pytest.mark.parametrize("bits", [1, 2, 3, 4, 5])
def test_pigeonring_finds_all_close_fingerprints(spark, bits):
    rng = random.Random(bits)
    near = [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, bits + 1)))
            for v in (rng.getrandbits(64) for _ in range(5)) for _ in range(12)]
    values = sorted({v - 2**64 if v >= 2**63 else v for v in near})
    pairs = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), bits)
    want = {(p, q) for p in values for q in values if p < q and ((p ^ q) % 2**64).bit_count() <= bits}
    assert {tuple(r) for r in pairs.collect()} == want


def test_tokens_match_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD + ["<|endoftext|> I'll  we've\t\tgo", "½ ² 12３", " a", "a\n \nb"]
    known = Tokenizer.from_file(path)
    for row in bpe.round_trip(documents(spark, texts), path).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = known.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("many", [repeats.MANY, 1, 0])
def test_repeated_strings_go_everywhere(spark, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY", many)
    passage = prose(9, 50)
    texts = ODD + [f"{prose(3, 30)} {passage} {prose(4, 30)}", passage[5:], f"{passage}{passage}", "ab" * 300]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    found = {r.doc_id: r for r in repeats.without_repeats(documents(spark, texts)).collect()}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if count[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(found[k].kept) == bytes(np.frombuffer(d, np.uint8)[~gone])
        assert (found[k].n_bytes, found[k].n_removed) == (len(d), gone.sum())
        assert found[k].n_spans == len(re.findall("1+", "".join(map(str, gone.astype(int)))))


def test_reordered_benchmark_items_are_caught(spark):
    rng = random.Random(6)
    item = [f"w{rng.randrange(900)}" for _ in range(40)]
    moved = item[25:] + ["and", "so"] + item[:25]
    texts = ODD + [" ".join(item), "x " + " ".join(moved).upper() + ".", " ".join(item[:20]), None]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.tiles, r.coverage) for r in found} == {(9, 7, 1, 1.0), (10, 7, 2, 1.0)}
    assert decontaminate.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_personal_data_spans_and_masks(spark):
    # made-up addresses and numbers
    texts = ODD + ["a@b.c%d@e.f", "1.2.3.4.5.6.7.8 256.1.1.1", "+1 (555) 010-2030, 4111 1111 1111 1111; 4111 1111 1111 1112",
                   "1 " * 9000, "a@b" + ".c" * 9000]
    docs = documents(spark, texts)
    rows = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.base] for r in personal_data.with_spans(docs).collect()}
    assert rows[9] == ["email:0:5", "email:5:11"] and rows[10] == ["ip:0:7", "ip:8:15"]
    assert rows[11] == ["phone:0:17", "card:19:38"] and not rows[12] and rows[13] == ["email:0:18003"]
    assert not any(rows[i] for i in range(9))
    masked = {r.doc_id: r.text for r in personal_data.mask_spans(docs, personal_data.SpanModel()).collect()}
    assert masked[10] == "[IP].[IP] 256.1.1.1" and masked[0] is None
    assert masked[11].startswith("[PHONE], [CARD]; ") and masked[5] == texts[5]


def test_reliable_labelers_outvote_one():
    belief = personal_data.reliabilities({(1, 1, 1): 50, (0, 0, 0): 50, (1, 1, -1): 10, (0, 1, 0): 5})
    assert belief[1, 1, 1] > 0.9 and belief[1, 1, -1] > 0.8 and belief[0, 1, 0] < 0.2


def test_forest_removes_false_alarms(spark):
    # made-up keys and digests
    text = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(text(i), "the password=" if i % 2 else "see commit ", " end", i % 2) for i in range(60)]
    forest = secrets.fit_forest(spark.createDataFrame(rows, "found string, before string, after string, label int"))
    texts = ODD + [f"my password={text(99)} ok", f"in commit {text(98)} ok"]
    found = secrets.secrets(documents(spark, texts), forest).collect()
    assert [(r.doc_id, r.start, r.end) for r in found] == [(9, 12, 52)]


def test_quality_tells_junk_from_prose(spark):
    texts = ODD + [prose(k, 80) for k in range(60)] + [prose(k, 80).replace(" ", "%%% $$") for k in range(60)]
    stats = quality.text_statistics(documents(spark, texts))
    labels = spark.createDataFrame([(i, int(i < 69)) for i in range(9, 129) if i % 3], "doc_id long, label int")
    score = dict(quality.score_quality(stats, quality.fit_quality(stats, labels)).collect())
    assert len(score) == len(texts) and all(0 <= s <= 1 for s in score.values())
    assert all((score[i] > 0.5) == (i < 69) for i in range(9, 129))
    assert {s for _, s in quality.score_quality(stats, quality.fit_quality(stats, labels.limit(0))).collect()} == {0.5}


def test_toxicity_by_compression(spark):
    bad = ["grumblefrotz", "snarkelwump"]  # invented insults
    texts = ODD + [prose(k, 80) + (f" {bad[k % 2]} " + prose(k + 500, 20)) * (k % 4 == 0) for k in range(240)]
    labels = spark.createDataFrame([(9 + k, int(k % 4 == 0)) for k in range(240) if k < 160], "doc_id long, label int")
    model = toxicity.train_toxicity(documents(spark, texts), labels)
    score = dict(toxicity.score_toxicity(documents(spark, texts), model).collect())
    assert len(score) == len(texts)
    assert all((score[9 + k] >= 0.7) == (k % 4 == 0) for k in range(160, 240))
    assert toxicity.keep_ordinary(documents(spark, ODD), model).count() == len(ODD)


def test_toxic_beginnings_of_words_that_are_common_inside_words(spark):
    # invented words: "achlich" only begins a word in toxic texts, and is part of others in all texts
    rng = random.Random(8)
    parts = ["ein", "der", "keit", "ung", "ver", "sch", "ge", "achlich", "heit", "ber"]
    def text(toxic):
        made = ["".join([rng.choice(parts[:7]), *rng.choices(parts, k=rng.randint(0, 3))]) for _ in range(150)]
        for k in rng.sample(range(150), 6 * toxic):
            made[k] = "achlich" + "".join(rng.choices(parts, k=2))
        return " ".join(made)
    texts = [text(k % 4 == 0) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, label int")
    model = toxicity.train_toxicity(documents(spark, texts), labels)
    score = dict(toxicity.score_toxicity(documents(spark, texts), model).collect())
    right = [(score[k] >= 0.7) == (k % 4 == 0) for k in range(300, 400)]
    assert sum(right[::4]) >= 23 and sum(right) >= 97


def test_nearest_codes_are_exact(spark):
    rng = random.Random(8)
    codes = [(i, rng.getrandbits(64) - 2**63 if i % 3 else rng.randrange(4)) for i in range(90)]
    odd = [(None, 1), (7000, None), codes[5]]
    table = spark.createDataFrame(codes + odd, "id long, code long")
    found: dict[int, list] = {}
    for r in code_search.nearest_codes(table, table.where("id % 30 = 0"), k=4).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.distance, r.neighbour_id))
    for q in (0, 30, 60):
        best = sorted((((codes[q][1] ^ c) % 2**64).bit_count(), i) for i, c in codes if i != q)[:4]
        assert sorted(found[q]) == [(k + 1, *b) for k, b in enumerate(best)]
    assert code_search.nearest_codes(table.limit(1), table.limit(1)).count() == 0
