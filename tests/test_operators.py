"""Generic operators against brute-force versions on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shopledger.operators.asof import latest_before
from shopledger.operators.components import connected_components
from shopledger.operators.dedup import keep_greatest_hash
from shopledger.operators.sessionize import session_starts

T0 = dt.datetime(2024, 1, 1, 23, 0, 0)


def _t(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for entity in ["a", "b", "c"]:
        t = 0.0
        for _ in range(60):
            t += rng.choice([0, 1, 5, 29, 30, 31, 45, 600, 1440])
            rows.append((entity, _t(t)))
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "e string, ts timestamp_ntz")
    got = {(r.e, r.ts, r.session_start) for r in session_starts(df, "e", "ts", 1800).collect()}

    want = set()
    for entity in {r[0] for r in rows}:
        times = sorted(t for e, t in rows if e == entity and t is not None)
        start = None
        for i, t in enumerate(times):
            if i == 0 or t - times[i - 1] > dt.timedelta(minutes=30):
                start = t
            want.add((entity, t, start))
    assert got == want


def test_sessions_keep_tied_events_together_across_midnight(spark):
    # T0 is 23:00, so the ties at 23:50 + 20 min are the first events of the next day
    rows = []
    for n in range(40):
        entity = f"e{n}"
        rows += [(entity, _t(0)), (entity, _t(25)), (entity, _t(50))] + [(entity, _t(70))] * (2 + n % 3)
        # a day opened by several events at one time, a day after the last
        rows += [(entity, _t(1500))] * (2 + n % 4) + [(entity, _t(1510))]
    df = spark.createDataFrame(rows, "e string, ts timestamp_ntz").repartition(7)
    got = sorted((r.e, r.ts, r.session_start) for r in session_starts(df, "e", "ts", 1800).collect())
    want = sorted((e, t, _t(0) if t <= _t(70) else _t(1500)) for e, t in rows)
    assert got == want


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(3)
    cands = [(k, _t(rng.randrange(0, 5000)), f"c{i:03d}") for i in range(200) for k in [rng.choice("xyz")]]
    cands += [("x", _t(100), "c900"), ("x", _t(100), "c901")]  # a tie on time
    probes = [(f"p{i}", rng.choice("xyzw"), _t(rng.randrange(0, 5000))) for i in range(100)]
    probes += [("p_tie", "x", _t(100)), ("p_null", None, _t(10))]
    cdf = spark.createDataFrame(cands, "k string, ts timestamp_ntz, id string")
    pdf = spark.createDataFrame(probes, "pid string, k string, at timestamp_ntz")
    out = latest_before(pdf, cdf, "k", "at", "ts", [], "id")
    got = {r.pid: (r.match.id if r.match else None) for r in out.collect()}
    for pid, k, at in probes:
        best = max(((ts, i) for ck, ts, i in cands if ck == k and ts <= at), default=None)
        assert got[pid] == (best[1] if best else None), pid


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randrange(60):02d}", f"n{rng.randrange(60):02d}") for _ in range(50)]
    edges += [(f"chain{i:02d}", f"chain{i + 1:02d}") for i in range(20)]  # a long path
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components_brute(edges)


def test_dedup_ignores_row_order_and_partitioning(spark):
    rows = [("k1", "h1", T0, "f1"), ("k1", "h2", T0, "f1"), ("k1", "h2", _t(5), "f0"),
            ("k2", "h9", T0, "f1"), ("k2", "h9", T0, "f2"), (None, "h3", T0, "f1"), (None, "h4", T0, "f1")]
    schema = "k string, _row_hash string, _loaded_at timestamp_ntz, _source_file string"
    want = {("k1", "h2", _t(5), "f0"), ("k2", "h9", T0, "f2"), (None, "h4", T0, "f1")}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, schema).repartition(seed + 1)
        assert {tuple(r) for r in keep_greatest_hash(df, ["k"]).collect()} == want


def test_hot_key_dedup_keeps_one_row(spark):
    df = spark.range(20000).select(
        F.lit("hot").alias("k"), F.md5(F.col("id").cast("string")).alias("_row_hash"),
        F.lit(T0).cast("timestamp_ntz").alias("_loaded_at"), F.lit("f").alias("_source_file"),
    )
    out = keep_greatest_hash(df.repartition(8), ["k"]).collect()
    assert len(out) == 1
    assert out[0]._row_hash == df.agg(F.max("_row_hash")).first()[0]


def test_components_settle_on_a_long_shuffled_chain_and_a_hub(spark):
    chain = list(range(1, 2001))
    random.Random(4).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5000, n) for n in range(5001, 7000)] + [(9000, 9000)]
    found = dict(connected_components(spark.createDataFrame(links, "src long, dst long")).collect())
    assert {found[n] for n in chain} == {1}
    assert {found[n] for n in range(5000, 7000)} == {5000} and found[9000] == 9000 and len(found) == 4001
