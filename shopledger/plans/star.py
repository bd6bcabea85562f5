"""The star schema: facts at their own grain in US dollars, with customer, product and date dimensions.

The mart repeats an order's revenue on every line and payment. Here each order, order line,
payment and refund is one fact, so sums over a fact table are true whatever dimensions join it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.skew import SPREAD, lookup_left
from shopledger.plans.build import in_parallel
from shopledger.plans.rates import convert_at_carried_rates
from shopledger.plans.warehouse import Warehouse
from shopledger.sources.commits import replace_table
from shopledger.sources.raw import read_feed

UNKNOWN, ANONYMOUS = "unknown", "anonymous"
FACT_COLUMNS = ("fact_id", "order_id", "customer_key", "product_key", "date_key", "currency", "amount", "amount_usd")


class MissingDimensionRows(ValueError):
    """Facts name keys that a dimension does not hold."""


@dataclass(frozen=True)
class StarSchema:
    """The stored tables: facts by name (order, order_item, payment, refund), dimensions by their key column."""

    facts: dict[str, DataFrame]
    dimensions: dict[str, DataFrame]

    def all_facts(self) -> DataFrame:
        """All facts in one table, named by the column ``fact``."""
        return reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("fact"), "*") for name, t in self.facts.items()])


def order_facts(wh: Warehouse) -> DataFrame:
    """One fact per order. Its customer is 'anonymous' without an id and 'unknown' without a dimension row."""
    known = wh.customers.where("customer_id IS NOT NULL").select("customer_id", F.lit(True).alias("known"))
    orders = lookup_left(wh.orders, known, "customer_id", "order_id", counted=read_feed(wh.spark, wh.root, "orders"))
    customer = F.when(F.col("known"), F.col("customer_id")).when(F.col("customer_id").isNull(), ANONYMOUS).otherwise(UNKNOWN)
    facts = orders.select(
        F.col("order_id").alias("fact_id"), "order_id", customer.alias("customer_key"),
        F.lit(None).cast("string").alias("product_key"), F.col("revenue_date").alias("date_key"), "currency",
        F.col("net_revenue").alias("amount"))
    return in_usd(wh, facts)


def of_order(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``customer_key``, ``order_date`` and ``order_currency`` of each row's order.

    Rows without an order id match none and are dealt out evenly instead of meeting in one task.
    """
    turn = F.when(F.col("order_id").isNull(), 1 + F.pmod(F.xxhash64("fact_id"), F.lit(SPREAD))).otherwise(0)
    found = orders.select(
        F.col("order_id").alias("__order"), F.lit(0).cast("long").alias("__place"), F.col("customer_key").alias("__customer"),
        F.col("date_key").alias("order_date"), F.col("currency").alias("order_currency"))
    joined = rows.withColumn("__turn", turn.cast("long")).join(
        found, (F.col("order_id") == F.col("__order")) & (F.col("__turn") == F.col("__place")), "left")
    return joined.withColumn("customer_key", F.coalesce("__customer", F.lit(UNKNOWN)))


def in_usd(wh: Warehouse, facts: DataFrame) -> DataFrame:
    return convert_at_carried_rates(facts, wh.landed("fx_rates"), "amount", "currency", "date_key", "amount_usd").select(*FACT_COLUMNS)


def line_facts(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """One fact per order line, dated and priced by its order."""
    lines = wh.order_items.select(
        F.col("order_item_id").alias("fact_id"), "order_id", F.coalesce("product_sku", F.lit(UNKNOWN)).alias("product_key"),
        F.col("revenue").alias("amount"))
    return in_usd(wh, of_order(lines, orders).withColumnsRenamed({"order_date": "date_key", "order_currency": "currency"}))


def money_facts(wh: Warehouse, table: DataFrame, key: str, amount: str, day: str, orders: DataFrame) -> DataFrame:
    """One fact per payment or refund, with a date and currency of its own."""
    rows = table.select(
        F.col(key).alias("fact_id"), "order_id", F.lit(None).cast("string").alias("product_key"),
        F.col(day).alias("date_key"), "currency", F.col(amount).alias("amount"))
    return in_usd(wh, of_order(rows, orders))


def customer_rows(wh: Warehouse) -> DataFrame:
    rows = wh.customers.where(F.col("customer_id").isNotNull() & ~F.col("customer_id").isin(UNKNOWN, ANONYMOUS))
    others = wh.spark.createDataFrame([(UNKNOWN,), (ANONYMOUS,)], "customer_key string")
    return rows.withColumnRenamed("customer_id", "customer_key").unionByName(others, allowMissingColumns=True)


def product_rows(wh: Warehouse) -> DataFrame:
    """One row per product; of several names the greatest counts."""
    names = wh.order_items.where(F.col("product_sku") != UNKNOWN).groupBy(F.col("product_sku").alias("product_key")).agg(
        F.max("product_name").alias("product_name"))
    return names.unionByName(wh.spark.createDataFrame([(UNKNOWN,)], "product_key string"), allowMissingColumns=True)


def date_rows(facts: dict[str, DataFrame]) -> DataFrame:
    days = reduce(DataFrame.union, [t.select("date_key").distinct() for t in facts.values()]).distinct().where("date_key IS NOT NULL")
    return days.selectExpr(
        "date_key", "to_date(date_trunc('month', date_key)) AS month", "to_date(date_trunc('quarter', date_key)) AS quarter",
        "year(date_key) AS year", "weekday(date_key) + 1 AS weekday")


def missing_keys(star: StarSchema) -> DataFrame:
    """(dimension, key) for each key that a fact names and its dimension lacks or holds more than once."""
    facts, parts = star.all_facts(), []
    for key, rows in star.dimensions.items():
        held = rows.groupBy(key).count().where("count = 1").select(key)
        named = facts.where(F.col(key).isNotNull()).select(key).distinct()
        parts.append(named.join(held, key, "left_anti").select(F.lit(key).alias("dimension"), F.col(key).cast("string").alias("key")))
    return reduce(DataFrame.union, parts)


def build_star_schema(wh: Warehouse, path: str) -> StarSchema:
    """Store the four fact tables and three dimensions under ``path``.

    Raises ``MissingDimensionRows`` when a fact has no row in a dimension that it names.
    """
    orders = replace_table(order_facts(wh), f"{path}/fact_order")
    plans = {
        "fact_order_item": lambda: line_facts(wh, orders),
        "fact_payment": lambda: money_facts(wh, wh.payments, "payment_id", "amount", "processed_date", orders),
        "fact_refund": lambda: money_facts(wh, wh.refunds, "refund_id", "refund_amount", "refunded_date", orders),
        "dim_customer": lambda: customer_rows(wh),
        "dim_product": lambda: product_rows(wh),
    }
    stored = dict(zip(plans, in_parallel(lambda name: replace_table(plans[name](), f"{path}/{name}"), list(plans))))
    facts = {"order": orders} | {n: stored[f"fact_{n}"] for n in ("order_item", "payment", "refund")}
    star = StarSchema(facts, {
        "customer_key": stored["dim_customer"], "product_key": stored["dim_product"],
        "date_key": replace_table(date_rows(facts), f"{path}/dim_date")})
    missing = missing_keys(star).limit(5).collect()
    if missing:
        raise MissingDimensionRows(f"no single dimension row for {[tuple(m) for m in missing]}")
    return star
