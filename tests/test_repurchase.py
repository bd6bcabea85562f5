"""Repurchase scores: right labels, and nothing after the cut-off moves a probability. Events are made up."""

from __future__ import annotations

import datetime as dt
import random

from shopledger.plans.repurchase import repurchase_model

CUTOFF, TRAIN = dt.datetime(2024, 10, 1), dt.datetime(2024, 7, 3)
EVENTS = "customer_id string, at timestamp_ntz"


def events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def test_labels_and_leaks(spark):
    rng = random.Random(1)
    day = lambda: CUTOFF + dt.timedelta(days=rng.uniform(-400, 120))
    orders = [(f"c{i % 200 if i % 3 else i % 20}", day()) for i in range(1500)] + [(None, day()), ("c1", None)]
    orders += [("edge", CUTOFF - dt.timedelta(days=1)), ("edge", CUTOFF + dt.timedelta(days=90)), ("new", CUTOFF)]
    clicks = [(f"c{rng.randrange(250)}", day()) for _ in range(2000)]
    found = {r.customer_id: r for r in repurchase_model(events(spark, orders), events(spark, clicks), CUTOFF, TRAIN).collect()}
    before = [c for c, at in orders if c and at and at < CUTOFF]
    again = {c for c, at in orders if c and at and CUTOFF <= at < CUTOFF + dt.timedelta(days=90)}
    assert {c: (r.orders_before, r.ordered_again) for c, r in found.items()} == {c: (before.count(c), c in again) for c in before}
    assert all(0 <= r.probability <= 1 for r in found.values()) and len({r.probability for r in found.values()}) > 50
    known = lambda rows: events(spark, [(c, at) for c, at in rows if at and at < CUTOFF])
    blind = {r.customer_id: r.probability for r in repurchase_model(known(orders), known(clicks), CUTOFF, TRAIN).collect()}
    assert all(abs(blind[c] - r.probability) < 1e-9 for c, r in found.items())


def test_quality_on_the_feeds(spark, data_root):
    from shopledger import jobs
    rows = jobs.repurchase_model(spark, f"{data_root}/sf0.1").collect()
    yes = sorted(r.probability for r in rows if r.ordered_again)
    no = [r.probability for r in rows if not r.ordered_again]
    from bisect import bisect_left, bisect_right
    wins = sum(len(yes) - (bisect_left(yes, p) + bisect_right(yes, p)) / 2 for p in no)
    assert len(rows) > 500 and wins / len(yes) / len(no) >= 0.55


def test_no_customers(spark):
    assert repurchase_model(events(spark, []), events(spark, []), CUTOFF, TRAIN).collect() == []
