"""Jobs without a SQL statement, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shopledger import jobs
from shopledger.feeds import FEEDS
from shopledger.plans import metrics as mx
from shopledger.plans.warehouse import Warehouse
from shopledger.sources.raw import land_rows, read_feed
from tests.fixtures import write_feeds


def test_identity_stitching_matches_union_find(spark, odd):
    clicks = Warehouse(spark, odd).clicks
    edges = {
        (r.anonymous_id, r.customer_id)
        for r in clicks.where(F.col("anonymous_id").isNotNull() & F.col("customer_id").isNotNull()).collect()
    }
    parent: dict[tuple, tuple] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in edges:
        ra, rc = find(("a", a)), find(("c", c))
        if ra != rc:
            parent[ra] = rc
    groups: dict[tuple, list] = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        customers = sorted(v for k, v in members if k == "c")
        visitors = [v for k, v in members if k == "a"]
        for v in visitors:
            want[v] = (customers[0], len(customers), len(visitors))
    got = {r.anonymous_id: (r.resolved_customer_id, r.group_customers, r.group_visitors)
           for r in jobs.identity_stitching(spark, odd).collect()}
    assert got == want


def test_source_preview_shows_the_first_rows_and_types(spark, odd):
    preview = {(r.feed, r.column_name): r for r in jobs.source_preview(spark, odd).collect()}
    assert len(preview) == sum(len(f.columns) for f in FEEDS.values())
    orders = land_rows(read_feed(spark, odd, "orders"), "orders")
    first = orders.orderBy("_loaded_at", "_source_file", *FEEDS["orders"].columns).limit(5).collect()
    assert preview[("orders", "order_id")].first_values == [r.order_id if r.order_id is not None else "NULL" for r in first]
    assert preview[("orders", "order_total")].inferred_type == "double"
    assert preview[("orders", "order_created_at")].inferred_type == "timestamp"
    assert preview[("order_items", "quantity")].inferred_type == "double"
    assert preview[("payments", "attempt_number")].inferred_type == "bigint"
    assert preview[("orders", "status")].inferred_type == "string"
    assert [preview[("orders", c)].position for c in FEEDS["orders"].columns] == list(range(1, 10))


def test_downstream_checks_cover_transforms_and_mart(spark, odd):
    report = jobs.check_downstream_models(spark, odd).collect()
    tables = {r.table for r in report}
    assert {"orders", "orders_enriched", "payments_enriched", "revenue_mart"} <= tables
    assert len(report) == len({(r.table, r.column_name, r.check) for r in report})
    failing = {(r.table, r.check) for r in report if not r.passed}
    assert ("revenue_mart", "not_null") in failing and ("orders_enriched", "non_negative") in failing


def test_metric_query_answers_by_synonyms(spark, odd):
    df = jobs.metric_query(spark, odd)
    assert df.columns == ["payment_provider", "processed_month", "net_revenue_after_refunds_usd",
                          "order_count", "total_payment_amount_usd"]
    mart = jobs.revenue_mart_rows(spark, odd).where(F.col("payment_status") == "authorized")
    want = mart.groupBy("payment_provider", "processed_month").agg(F.count_distinct("order_id").alias("n"))
    got = {(r.payment_provider, r.processed_month): r.order_count for r in df.collect()}
    assert got == {(r.payment_provider, r.processed_month): r.n for r in want.collect()}


def _union_find_groups(edges):
    parent: dict[tuple, tuple] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in edges:
        ra, rc = find(("a", a)), find(("c", c))
        if ra != rc:
            parent[ra] = rc
    return {node: find(node) for node in list(parent)}


def _funnel_by_brute_force(clicks, orders, window=dt.timedelta(days=30)):
    group = _union_find_groups({(a, c) for a, c, _ in clicks if a is not None and c is not None})
    orders_of_group: dict[tuple, list] = {}
    for customer, at in orders:
        if customer is not None and at is not None and ("c", customer) in group:
            orders_of_group.setdefault(group[("c", customer)], []).append(at)
    firsts: dict[tuple, dt.datetime] = {}
    for a, _, at in clicks:
        if a is not None and at is not None:
            key = (a, dt.date(at.year, at.month, 1))
            firsts[key] = min(firsts.get(key, at), at)
    out: dict[dt.date, list] = {}
    for (a, month), first in firsts.items():
        counts = out.setdefault(month, [0, 0, 0])
        counts[0] += 1
        g = group.get(("a", a))
        if g is not None:
            counts[1] += 1
            if any(first <= at <= first + window for at in orders_of_group.get(g, [])):
                counts[2] += 1
    return {m: tuple(c) for m, c in out.items()}


def _funnel_rows(df):
    return {r.click_month: (r.visitors, r.linked_visitors, r.converted_visitors) for r in df.collect()}


def test_visitor_conversion_funnel_matches_brute_force(spark, odd):
    wh = Warehouse(spark, odd)
    clicks = [(r.anonymous_id, r.customer_id, r.clicked_at)
              for r in wh.clicks.select("anonymous_id", "customer_id", "clicked_at").collect()]
    orders = [(r.customer_id, r.order_created_at)
              for r in wh.staged("orders").select("customer_id", "order_created_at").collect()]
    want = _funnel_by_brute_force(clicks, orders)
    assert sum(v[2] for v in want.values()) > 0
    assert _funnel_rows(jobs.visitor_conversion_funnel(spark, odd)) == want


def test_visitor_conversion_funnel_window_edges(spark):
    # Invented visitors, customers and orders, made up for the test.
    order = "{},{},{},03-01-2023 00:00:00,completed,USD,10,0,0"
    feeds = {
        "marketing_clicks": [
            "K1,C1,V1,email,2023-03-01 10:00:00,spring,news,email",  # V1 -> C1
            "K2,,V1,email,2023-04-02 08:00:00,spring,news,email",
            "K3,C2,V2,email,2023-03-01 10:00:00,spring,news,email",  # V2 -> C2
            "K4,C3,V3,search,2023-03-02 12:00:00,spring,bing,",  # V3 -> C3 and C4
            "K5,C4,V3,search,2023-03-03 12:00:00,spring,bing,",
            "K6,,V4,search,2023-03-10 12:00:00,spring,bing,",  # never linked
            "K7,C5,V5,search,,spring,bing,",  # no time
            "K8,C1,,search,2023-03-11 12:00:00,spring,bing,",  # no visitor
        ],
        "orders": [
            order.format("O1", "C1", "2023-03-31 10:00:00"),  # exactly 30 days after V1's first click
            order.format("O2", "C1", "2023-04-02 08:00:00"),  # at V1's first April click
            order.format("O3", "C2", "2023-03-01 09:00:00"),  # before V2's click, same day
            order.format("O4", "C2", "2023-03-31 10:00:01"),  # one second too late
            order.format("O5", "C4", "2023-03-15 08:00:00"),  # the group's other customer
            order.format("O6", "", "2023-03-15 08:00:00"),
        ],
    }
    folder = write_feeds(spark, tempfile.mkdtemp(prefix="funnel-"), feeds)
    got = _funnel_rows(jobs.visitor_conversion_funnel(spark, folder))
    assert got == {dt.date(2023, 3, 1): (4, 3, 2), dt.date(2023, 4, 1): (1, 1, 1)}


def test_metric_query_groups_by_every_name(spark, odd):
    mart = jobs.revenue_mart_rows(spark, odd)
    for names in (mx.TIME_DIMENSIONS, mx.DIMENSIONS):
        for name, synonyms in names.items():
            for word in (name, *synonyms):
                assert mx.metric_query(mart, ["orders"], by=[word]).columns == [name, "order_count"]
