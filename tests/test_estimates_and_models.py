"""Estimates within their stated error, learned scores better than chance."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shopledger.plans import estimates, models
from shopledger.plans.warehouse import Warehouse


def _within(estimate: int, exact: int) -> bool:
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_customers_and_orders_by_month(spark, sf001):
    wh = Warehouse(spark, sf001)
    exact = {
        r.revenue_month: (r.c, r.o)
        for r in wh.mart.groupBy("revenue_month").agg(
            F.count_distinct("customer_id").alias("c"), F.count_distinct("order_id").alias("o")
        ).collect()
    }
    got = estimates.approx_distinct_customers_by_month(wh).collect()
    assert {r.revenue_month for r in got} == set(exact)
    for r in got:
        assert _within(r.approx_customers, exact[r.revenue_month][0])
        assert _within(r.approx_orders, exact[r.revenue_month][1])


def test_distinct_visitors_by_campaign(spark, odd):
    wh = Warehouse(spark, odd)
    exact = {
        (r.campaign, r.utm_source): (r.n, r.v, r.c)
        for r in wh.clicks.groupBy("campaign", "utm_source").agg(
            F.count("*").alias("n"), F.count_distinct("anonymous_id").alias("v"),
            F.count_distinct("customer_id").alias("c"),
        ).collect()
    }
    got = estimates.approx_distinct_visitors_by_campaign(wh).collect()
    assert len(got) == len(exact)
    for r in got:
        n, v, c = exact[(r.campaign, r.utm_source)]
        assert r.clicks == n and _within(r.approx_visitors, v) and _within(r.approx_customers, c)


def test_order_value_quantiles_by_rank(spark, sf001):
    wh = Warehouse(spark, sf001)
    values = {}
    for r in wh.orders.where(F.col("net_revenue").isNotNull()).select("currency", "revenue_month", "net_revenue").collect():
        values.setdefault((r.currency, r.revenue_month), []).append(r.net_revenue)
    got = estimates.approx_order_value_quantiles(wh).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.currency, r.revenue_month)])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0), (q, n)


@pytest.mark.parametrize(("fit", "feed", "key"), [
    (models.payment_failure_model, "payments", "payment_id"), (models.refund_fraud_model, "refunds", "refund_id")])
def test_models_score_every_row_and_beat_chance_on_held_out_rows(spark, sf001, fit, feed, key):
    wh = Warehouse(spark, sf001)
    scored = fit(wh)
    rows = scored.rows.collect()
    assert sorted(r[key] for r in rows) == sorted(r[key] for r in wh.staged(feed).select(key).collect())
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert {r.split for r in rows} == {"train", "test"}
    assert scored.held_out_auc > 0.5
