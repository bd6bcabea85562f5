"""The hand-worked example: from delivered rows to mart rows and metrics."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from shopledger import jobs
from shopledger.plans import metrics as mx
from shopledger.plans import quality
from shopledger.plans.warehouse import Warehouse
from tests.fixtures import EXAMPLE, write_feeds


@pytest.fixture(scope="module")
def example(spark):
    return write_feeds(spark, tempfile.mkdtemp(prefix="example-"), EXAMPLE)


def test_rate_dedup_keeps_greatest_hash():
    usd = hashlib.md5("2023-04-10||USD||USD||1.01||ecb".encode()).hexdigest()
    aed = hashlib.md5("2023-04-10||USD||AED||3.67||ecb".encode()).hexdigest()
    assert usd.startswith("9bbe1986") and aed.startswith("0fb4f214")


def test_mart_rows(spark, example):
    mart = jobs.revenue_mart_rows(spark, example)
    rows = sorted(
        (r.order_id, r.product_id, r.payment_amount, r.revenue_date, r.normalised_revenue,
         r.normalised_payment_amount, r.normalised_refund_amount)
        for r in mart.collect()
    )
    d1, d2, d3 = dt.date(2023, 3, 2), dt.date(2023, 4, 5), dt.date(2023, 4, 10)
    assert rows == sorted([
        ("O1", "SKU1", 120.0, d1, 125.0, 150.0, 30.0),
        ("O1", "SKU2", 120.0, d1, 125.0, 150.0, 30.0),
        ("O1", "SKU1", 120.0, d1, 125.0, 160.0, 30.0),
        ("O1", "SKU2", 120.0, d1, 125.0, 160.0, 30.0),
        ("O2", "SKU1", 55.0, d2, 50.0, 55.0, 60.0),
        ("O4", "SKU2", 367.0, d3, None, None, None),
    ])


def _metrics(df):
    r = df.first()
    return (r.total_revenue_usd, r.total_payment_amount_usd, r.total_refunds_usd,
            r.net_revenue_after_refunds_usd, r.order_count, r.customer_count)


@pytest.mark.parametrize("filters,expected", [
    ((), (550, 675, 180, 370, 3, 2)),
    (("authorized payments",), (250, 320, 60, 190, 2, 2)),
    (("refunded orders",), (550, 675, 180, 370, 2, 1)),
    (("opted in customers",), (500, 620, 120, 380, 1, 1)),
])
def test_metrics_with_filters(spark, example, filters, expected):
    mart = Warehouse(spark, example).mart
    got = _metrics(mx.metric_query(mart, list(mx.METRIC_ORDER), filters=filters))
    assert got == expected


def test_metrics_by_month_and_currency(spark, example):
    mart = Warehouse(spark, example).mart
    by_month = {r.revenue_month: r for r in mx.metric_table(mart, ["revenue_month"]).collect()}
    assert _metrics_row(by_month[dt.date(2023, 3, 1)]) == (500, 620, 120, 380, 1, 1)
    assert _metrics_row(by_month[dt.date(2023, 4, 1)]) == (50, 55, 60, -10, 2, 1)
    aed = mx.metric_query(mart, list(mx.METRIC_ORDER), by=["currency"]).where(F.col("order_currency") == "AED")
    assert _metrics(aed) == (None, None, None, 0, 1, 1)


def _metrics_row(r):
    return (r.total_revenue_usd, r.total_payment_amount_usd, r.total_refunds_usd,
            r.net_revenue_after_refunds_usd, r.order_count, r.customer_count)


def test_count_once_removes_the_fan_out(spark, example):
    rows = jobs.revenue_count_once(spark, example).agg(
        F.sum("total_revenue_usd"), F.sum("total_payment_amount_usd"), F.sum("total_refunds_usd"),
        F.sum("net_revenue_after_refunds_usd"),
    ).first()
    assert tuple(rows) == (175, 365, 90, 85)


def test_line_revenue_and_reversals(spark, example):
    items = {r.order_item_id: r for r in Warehouse(spark, example).order_items.collect()}
    assert items["I1"].revenue == 50 and items["I1"].reversals is False
    assert items["I2"].revenue == -20 and items["I2"].reversals is True


def test_quality_checks_fail_only_on_the_bad_click(spark, example):
    wh = Warehouse(spark, example)
    failed = {(r.table, r.column_name, r.check) for r in quality.quality_suite(wh).collect() if not r.passed}
    assert failed == {("marketing_clicks", "utm_source", "accepted_values"),
                      ("marketing_clicks", "utm_medium", "not_null")}
    assert [r.payment_id for r in quality.check_fx_coverage(wh).collect()] == ["PF"]
    assert [r.order_id for r in quality.check_orders_have_items(wh).collect()] == ["O5"]
    over = [(r.order_id, r.paid_usd, r.refunded_usd, r.status) for r in quality.check_refunds_within_paid(wh).collect()]
    assert over == [("O2", 55.0, 60.0, "over")]


def test_semantic_names_resolve_within_kind():
    assert mx.resolve("net revenue", mx.METRICS) == "net_revenue_after_refunds_usd"
    assert mx.resolve("net_revenue", mx.FACTS) == "net_revenue"
    assert mx.resolve("gross revenue", mx.METRICS) == "total_revenue_usd"
    with pytest.raises(KeyError):
        mx.resolve("net_revenue", mx.METRICS)
    with pytest.raises(KeyError):
        mx.resolve("revenue usd", mx.METRICS)
