"""SimHash near-duplicates: 64-bit fingerprints linked through pigeonring filtering.

Two fingerprints within ``max_bits`` differing bits are linked. The 64 bits
form a ring of ``max_bits + 1`` segments. Some segment then starts a chain in
which the first one segment has no difference, the first two together at most
one, the first three at most two, and so on: the differences stay within each
chain's proportional share. The first two budgets become an equality join (the
two segments as a key, looked up as they are and with each bit of the second
flipped), the longer chains and the full distance are checked in the join's
condition, so candidates that fail never leave it.

Only distinct fingerprints are compared. A large group of copies is one row
there, and gets its links back through its fingerprint.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.tables import ID, id_and_text, map_texts, read_table
from shopledger.operators.components import connected_components
from shopledger.session import work_dir

BITS = 64
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once; bounds memory for very long texts


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set
    when more than half of the shingles' hashes have it. A text with fewer
    words than a shingle has one shingle, all its words.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digests = b"".join(xxhash.xxh64_digest(s, SEED) for s in shingles)
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = sum(
        np.unpackbits(hashes[i:i + BLOCK], axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), BLOCK)
    )
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row; a NULL text counts as empty."""
    def work(ids, texts):
        return {ID: ids, "fp": [simhash(t, shingle_words) for t in texts]}

    return map_texts(id_and_text(docs), "doc_id bigint, fp bigint", work)


def linked_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (p, q), p < q, of distinct fingerprints ``fp`` at most ``max_bits`` bits apart.

    A pair can appear once per chain that reveals it.
    """
    if max_bits < 1:
        return distinct.selectExpr("fp AS p", "fp AS q").where("false")
    count = max_bits + 1
    edges = [BITS * i // count for i in range(count + 1)]
    widths = [b - a for a, b in zip(edges, edges[1:])]
    rings = [widths[i:] + widths[:i] for i in range(count)]
    starts = []
    for i, ring in enumerate(rings):
        turned = f"(shiftleft(fp, {edges[i]}) | shiftrightunsigned(fp, {BITS - edges[i]}))" if i else "fp"
        starts.append(f"named_struct('start', {i}, 'turned', {turned}, 'chain', "
                      f"shiftrightunsigned({turned}, {BITS - ring[0] - ring[1]}), 'second', {ring[1]})")
    held = distinct.selectExpr("fp", f"inline(array({', '.join(starts)}))")
    asked = held.selectExpr(
        "fp AS p", "turned AS p_turned", "start",
        "explode(concat(array(chain), transform(sequence(0, second - 1), b -> chain ^ shiftleft(1L, b)))) AS chain",
    )
    told = held.selectExpr("fp AS q", "turned AS q_turned", "start", "chain")
    checks = ["p < q", f"bit_count(p ^ q) <= {max_bits}"]
    for length in range(3, count):
        rest = ", ".join(str(BITS - list(accumulate(ring))[length - 1]) for ring in rings)
        checks.append(f"bit_count(shiftrightunsigned(p_turned ^ q_turned, "
                      f"element_at(array({rest}), a.start + 1))) <= {length - 1}")
    on = "a.start = b.start AND a.chain = b.chain AND " + " AND ".join(checks)
    return asked.alias("a").join(told.alias("b"), F.expr(on)).select("p", "q")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id): each document with the smallest doc_id it is linked to, directly or through others.

    Every row is kept, in any text state: empty and NULL texts share
    fingerprint 0. Rows that repeat a doc_id belong together. An empty table
    gives an empty result.
    """
    work_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()  # texts are read and hashed once
    groups = prints.groupBy("fp").agg(F.min(ID).alias("first_id"))
    pairs = linked_fingerprints(groups.select("fp"), max_bits)
    links = (
        pairs.join(groups.selectExpr("fp AS p", "first_id AS src"), "p")
        .join(groups.selectExpr("fp AS q", "first_id AS dst"), "q").select("src", "dst")
    )
    components = connected_components(links).withColumnRenamed("node", "first_id")
    named = groups.join(components, "first_id", "left").selectExpr("fp", "coalesce(component, first_id) AS component_id")
    return prints.join(named, "fp").select(ID, "fp", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.selectExpr(ID, "lower(lpad(hex(fp), 16, '0')) AS fingerprint", "component_id")
