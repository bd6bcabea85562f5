"""Demand forecasts: right months and units, nothing learned from later lines. Lines are made up."""

from __future__ import annotations

import datetime as dt
import random

from shopledger import jobs
from shopledger.plans.demand import demand_forecast

CUTOFF = dt.date(2024, 10, 1)
LINES = "product_sku string, at timestamp_ntz, quantity bigint"


def test_units_and_no_look_ahead(spark):
    rng = random.Random(2)
    day = lambda: dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(730))
    lines = [(f"s{rng.randrange(30)}", day(), rng.choice([1, 2, 3, -1, None])) for _ in range(2000)]
    lines += [("new", dt.datetime(2024, 10, 1), 5), (None, day(), 1), ("s1", None, 1), ("edge", dt.datetime(2024, 9, 30, 23, 59), 7)]
    run = lambda rows: {(r.product_sku, r.month): r for r in demand_forecast(spark.createDataFrame(rows, LINES), CUTOFF).collect()}
    found = run(lines)
    months = [dt.date(2024, m, 1) for m in (10, 11, 12)]
    cut = dt.datetime(2024, 10, 1)
    assert set(found) == {(s, m) for s, at, _ in lines if s and at and at < cut for m in months}
    for (sku, month), row in found.items():
        assert row.units == sum(q or 0 for s, at, q in lines if s == sku and at and at.date().replace(day=1) == month)
    blind = run([r for r in lines if r[1] and r[1] < cut])
    assert {k: r.forecast_units for k, r in blind.items()} == {k: r.forecast_units for k, r in found.items()}
    assert run([]) == {}


def test_beats_the_quarter_before(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = jobs.product_demand_forecast(spark, root).collect()
    wh = jobs.Warehouse(spark, root)
    orders = wh.staged("orders").selectExpr("order_id", "to_date(date_trunc('month', order_created_at)) AS month")
    units = wh.order_items.join(orders, "order_id").groupBy("product_sku", "month").agg({"quantity": "sum"}).collect()
    past = {(s, m): n or 0 for s, m, n in units}
    naive = sum((past.get((r.product_sku, r.month.replace(month=r.month.month - 3)), 0) - r.units) ** 2 for r in rows)
    missed = sum((r.forecast_units - r.units) ** 2 for r in rows)
    assert len(rows) >= 1000 and missed <= 0.8 * naive
