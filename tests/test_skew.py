"""Lookups by skewed keys: right rows, and no task with far more rows than the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopledger.operators.skew import lookup_left


def test_frequent_and_missing_keys_are_spread(spark):
    half = "CASE WHEN id % 2 = 0 THEN 'often' WHEN id % 4 = 1 THEN NULL ELSE concat('c', id % 500) END"
    orders = spark.range(40000).selectExpr("id AS order_id", f"{half} AS customer")
    customers = spark.range(400).selectExpr("concat('c', id) AS customer", "id AS country").union(
        spark.createDataFrame([("often", -1)], "customer string, country long"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:  # a lookup too large to broadcast, with plain shuffles
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = lookup_left(orders, customers, "customer", "order_id", most=10)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        rows = {r.order_id: (r.customer, r.country) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)
    assert len(rows) == 40000
    for i, (customer, country) in rows.items():
        name = "often" if i % 2 == 0 else None if i % 4 == 1 else f"c{i % 500}"
        number = -1 if name == "often" else i % 500 if name and i % 500 < 400 else None
        assert (customer, country) == (name, number)
