"""Channel contribution against paths followed one by one. Clicks and orders are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from shopledger.plans.contribution import channel_contribution

CLICKS = "customer_id string, at timestamp_ntz, click_id string, channel string"
ORDERS = "customer_id string, at timestamp_ntz"


def paths(clicks, orders):
    """Each customer's journeys as lists of states."""
    found = {}
    for customer, at, click, channel in sorted((c for c in clicks if c[0] and c[1]), key=lambda c: (c[1], c[2])):
        later = [t for c, t in orders if c == customer and t and t >= at]
        found.setdefault((customer, min(later, default=None)), []).append(("click", channel))
    return [["start", *steps, "none" if end is None else "order"] for (_, end), steps in found.items()]


def order_chance(journeys, removed=()):
    """Chance of an order from the start, by letting the chain run until it has ended."""
    moves = Counter(pair for path in journeys for pair in zip(path, path[1:]))
    total = Counter()
    for (a, _), n in moves.items():
        total[a] += n
    at, ordered = {"start": 1.0}, 0.0
    for _ in range(3000):
        ahead = Counter()
        for (a, b), n in moves.items():
            if b not in removed:
                ahead[b] += at.get(a, 0) * n / total[a]
        ordered += ahead.pop("order", 0)
        at = ahead
    return ordered


def test_matches_paths(spark):
    rng = random.Random(4)
    hour = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(240))
    clicks = [(f"c{rng.randrange(12)}", hour(), f"k{i:03}", rng.choice(["email", "social", "Email", None])) for i in range(300)]
    clicks += [(None, hour(), "x1", "email"), ("c1", None, "x2", "email")]
    orders = [(f"c{rng.randrange(14)}", hour()) for _ in range(60)] + [(None, hour()), ("c2", None), ("c3", clicks[0][1])]
    orders += orders[:5]  # several orders at one time
    result = channel_contribution(spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(orders, ORDERS)).collect()
    journeys = paths(clicks, orders)
    whole = order_chance(journeys)
    effect = {c: 1 - order_chance(journeys, {("click", c)}) / whole for c in ("email", "social", "Email", None)}
    counts = Counter(c[3] for c in clicks if c[0] and c[1])
    assert {r.channel: r.clicks for r in result} == counts
    for r in result:
        assert r.removal_effect == pytest.approx(effect[r.channel], abs=1e-9)
        assert r.share == pytest.approx(effect[r.channel] / sum(effect.values()), abs=1e-9)


def test_no_orders_and_no_clicks(spark):
    clicks = spark.createDataFrame([("c", dt.datetime(2024, 1, 1), "k", "email")], CLICKS)
    nothing = spark.createDataFrame([], ORDERS)
    assert [tuple(r) for r in channel_contribution(clicks, nothing).collect()] == [("email", 1, None, None)]
    assert channel_contribution(clicks.limit(0), nothing).collect() == []
