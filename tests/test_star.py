"""The star schema over the worked example: every fact once, every key with one dimension row."""

from __future__ import annotations

import pytest

from shopledger.plans import star
from shopledger.plans.warehouse import Warehouse
from tests.fixtures import EXAMPLE, write_feeds

# made-up rows: an order of a customer that no feed names, a line, a payment and a refund without a known order
ODD = EXAMPLE | {
    "orders": EXAMPLE["orders"] + ["O9,C9,2023-03-05 10:00:00,03-05-2023 10:00:00,completed,EUR,75,0,0"],
    "order_items": EXAMPLE["order_items"] + ["I9,,none,Mug,1,30,", "I8,GONE,SKU9,Pen,1,3,"],
    "payments": EXAMPLE["payments"] + ["PX,,1,adyen,card,authorized,20,USD,n/a,,"],
    "refunds": EXAMPLE["refunds"] + ["R9,,GONE,10,EUR,fraud,01-01-2020 12:00"],
}


def test_each_fact_once_with_its_dimensions(spark, tmp_path):
    wh = Warehouse(spark, write_feeds(spark, str(tmp_path / "feeds"), ODD))
    stored = star.build_star_schema(wh, str(tmp_path / "star"))
    facts = stored.all_facts()
    joined = facts.join(stored.dimensions["customer_key"], "customer_key").join(
        stored.dimensions["product_key"], "product_key", "left").join(stored.dimensions["date_key"], "date_key", "left")
    found = {r.fact_id: r for r in joined.collect()}
    assert joined.count() == facts.count() == len(found) == 6 + 7 + 8 + 3
    usd = {k: found[k].amount_usd for k in ("O1", "O9", "I1", "I8", "PX", "R1", "R9")}
    # O9 has no rate of its own day and takes the one of March 3rd; R9 is older than every rate
    assert usd == {"O1": 125.0, "O9": 100.0, "I1": 62.5, "I8": None, "PX": 20.0, "R1": 30.0, "R9": None}
    assert [found[k].customer_key for k in ("O1", "O2", "O9", "I1", "I8", "I9", "R9")] == [
        "C1", "anonymous", "unknown", "C1", "unknown", "unknown", "unknown"]
    assert (found["I9"].product_key, found["PX"].date_key, found["O1"].product_key) == ("unknown", None, None)


def test_missing_dimension_rows_are_reported(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, write_feeds(spark, str(tmp_path / "feeds"), ODD))
    monkeypatch.setattr(star, "product_rows", lambda wh: wh.spark.createDataFrame([("SKU1", None)], "product_key string, product_name string"))
    with pytest.raises(star.MissingDimensionRows, match="SKU2"):
        star.build_star_schema(wh, str(tmp_path / "star"))
