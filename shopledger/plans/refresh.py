"""The stored revenue mart, kept up to date load after load.

A refresh works out which orders the new rows can touch: those they name, those
of earlier versions of the same lines, payments and refunds, and stored ones whose customer or
exchange rate changed. Only these orders are built again. Their old and new mart rows
are compared, and only revenue months in which they differ are written. Several months of loads
are worked out in one pass, which finds for every mart row the months in which it counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.feeds import FEEDS, LOADED_AT
from shopledger.operators.history import FOREVER, VALID_FROM, VALID_TO, version_periods
from shopledger.plans import mart as mart_plan
from shopledger.plans import transforms as tr
from shopledger.plans.staging import STAGERS, TYPED
from shopledger.session import settled
from shopledger.sources.partitions import PartitionedTable, label

MART_FEEDS = ("orders", "order_items", "payments", "refunds", "customers", "fx_rates")
PARTS_OF_ORDERS = ("order_items", "payments", "refunds")
_TYPES = {"marketing_opt_in": T.BooleanType()}
_AMOUNTS = ("net_revenue", "normalised_revenue", "payment_amount", "normalised_payment_amount", "refund_amount",
            "normalised_refund_amount")
MART_SCHEMA = T.StructType([
    T.StructField(c, _TYPES.get(c) or (T.DoubleType() if c in _AMOUNTS else T.DateType()
                                       if c.endswith(("_date", "_month", "_quarter")) else T.StringType()))
    for c in mart_plan.MART_COLUMNS
])
MONTH = "revenue_month"


def mart_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored revenue mart under ``path``, partitioned by revenue month."""
    return PartitionedTable(spark, path, MART_SCHEMA, MONTH)


def _rates(raw_rates: DataFrame) -> DataFrame:
    return mart_plan.usd_rates(tr.fx_rates_clean(STAGERS["fx_rates"](raw_rates)))


def touched_orders(old: dict[str, DataFrame], new: dict[str, DataFrame], mart: DataFrame) -> DataFrame:
    """(order_id) of every order whose mart rows the ``new`` raw rows can change, given the ``old`` ones and their mart."""
    found = [new["orders"].select("order_id")]
    for feed in PARTS_OF_ORDERS:
        key = FEEDS[feed].key
        ids = new[feed].select(key).distinct()
        found += [new[feed].select("order_id"), old[feed].join(ids, key, "left_semi").select("order_id")]
    found.append(mart.join(new["customers"].select("customer_id").distinct(), "customer_id", "left_semi").select("order_id"))
    before, after = _rates(old["fx_rates"]), _rates(old["fx_rates"].unionByName(new["fx_rates"]))
    moved = before.exceptAll(after).unionByName(after.exceptAll(before)).select("rate_date", "rate_currency").distinct()
    uses = {"revenue_date": "currency", "processed_date": "payment_currency", "refunded_date": "refund_currency"}
    used = mart.select("order_id", F.inline(F.array(*[
        F.struct(F.col(d).alias("rate_date"), F.col(c).alias("rate_currency")) for d, c in uses.items()])))
    found.append(used.join(moved, ["rate_date", "rate_currency"], "left_semi").select("order_id"))
    return reduce(DataFrame.union, found).where("order_id IS NOT NULL").distinct()


def _rows_of(raw: dict[str, DataFrame], orders: DataFrame) -> dict[str, DataFrame]:
    """The raw tables, without rows that cannot matter to the given orders (order_id)."""
    kept = raw | {"orders": raw["orders"].join(orders, "order_id", "left_semi")}
    for feed in PARTS_OF_ORDERS:
        key = FEEDS[feed].key  # a version that names another order may be the one that counts
        ids = raw[feed].join(orders, "order_id", "left_semi").select(key).distinct()
        kept[feed] = raw[feed].join(ids, key, "left_semi")
    return kept


def mart_of_orders(raw: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """The mart rows of the given orders (order_id), from all versions of their raw rows."""
    staged = {feed: STAGERS[feed](rows) for feed, rows in _rows_of(raw, orders).items()}
    return mart_plan.revenue_mart(
        tr.orders_enriched(staged["orders"]), tr.order_items_enriched(staged["order_items"]),
        tr.payments_enriched(staged["payments"]), tr.refunds_enriched(staged["refunds"]),
        tr.customer_rows(staged["customers"]), _rates(raw["fx_rates"]), delivered_orders=raw["orders"])


def month_number(day: F.Column) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def mart_versions(raw: dict[str, DataFrame]) -> DataFrame:
    """All mart rows that the raw rows ever gave at the end of a load month, with the numbers of those months."""
    held, staged = (VALID_FROM, VALID_TO), {}
    for feed in MART_FEEDS:
        versions = version_periods(raw[feed].withColumn("__load", month_number(F.col(LOADED_AT))), [FEEDS[feed].key], "__load")
        staged[feed] = TYPED[feed](versions.withColumn(VALID_TO, F.coalesce(VALID_TO, F.lit(FOREVER))), *held)
    rates = mart_plan.usd_rates(tr.fx_rates_clean(staged["fx_rates"], *held), *[F.col(c) for c in held])
    return mart_plan.mart_versions(
        tr.orders_enriched(staged["orders"], *held), tr.order_items_enriched(staged["order_items"], *held),
        tr.payments_enriched(staged["payments"], *held), tr.refunds_enriched(staged["refunds"], *held),
        tr.customer_rows(staged["customers"], *held), settled(rates, "refresh"), delivered_orders=raw["orders"])


def refresh_mart(table: PartitionedTable, old: dict[str, DataFrame], new: dict[str, DataFrame], months: list[dt.date]) -> None:
    """Bring the stored mart of the ``old`` raw rows to that of the old and ``new`` ones together.

    ``months`` are the calendar months in which the new rows were loaded, without a gap. Each gives one version of the table.
    """
    mart = table.read().select(*mart_plan.MART_COLUMNS)
    raw = {f: old[f].unionByName(new[f]) for f in MART_FEEDS}
    before, untouched = mart, mart.limit(0)
    if table.latest():
        orders = settled(touched_orders(old, new, mart), "refresh")
        raw = _rows_of(raw, orders)
        before, untouched = mart.join(orders, "order_id", "left_semi"), mart.join(orders, "order_id", "left_anti")
    first, last = (m.year * 12 + m.month - 1 for m in (months[0], months[-1]))
    rows = settled(mart_versions(raw).where(F.col(VALID_TO) > first), "refresh")

    at = lambda month, n: F.struct(month.alias("at"), F.lit(n).alias("n"))
    comes, goes = at(F.greatest(VALID_FROM, F.lit(first)), 1), at(F.col(VALID_TO), -1)
    signed = rows.select(*mart_plan.MART_COLUMNS, F.inline(F.array(comes, goes))).where(F.col("at") <= last).unionByName(
        before.select("*", F.lit(first).alias("at"), F.lit(-1).alias("n")))
    differing = signed.groupBy(*mart_plan.MART_COLUMNS, "at").agg(F.sum("n").alias("n")).where("n != 0")
    found = differing.groupBy("at", label(MONTH).alias("month")).agg(
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"), F.sum(F.greatest("n", F.lit(0))).alias("added")).collect()
    series = {m.isoformat(): {} for m in months}
    for c in found:
        series[months[c["at"] - first].isoformat()][c.month] = (c.removed, c.added)

    changed = rows.sparkSession.createDataFrame(
        [(m.year * 12 + m.month - 1, m.isoformat(), p) for m in months for p in series[m.isoformat()]],
        "at int, tag string, changed_month string")
    always = untouched.select("*", F.lit(first).alias(VALID_FROM), F.lit(FOREVER).alias(VALID_TO))
    written = rows.unionByName(always).join(
        F.broadcast(changed),
        (label(MONTH) == F.col("changed_month")) & (F.col("at") >= F.col(VALID_FROM)) & (F.col("at") < F.col(VALID_TO)))
    table.publish_series(written.hint("rebalance", "tag", MONTH), "tag", series)


def files_per_month(spark: SparkSession) -> int:
    """Write tasks per month, so that a busy month is not written by a single one."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)


def refresh_by_month(table: PartitionedTable, raw: dict[str, DataFrame]) -> DataFrame:
    """One refresh for each calendar month of loads that the table does not hold yet; returns the report on all of them.

    ``raw`` are landed raw tables. A version's tag is the first day of its load month,
    so a run after a stop goes on with the next one, and a run without new loads changes nothing.
    """
    loaded = reduce(DataFrame.union, [raw[f].select(LOADED_AT) for f in MART_FEEDS])
    first, last = loaded.agg(F.date_trunc("month", F.min(LOADED_AT)), F.max(LOADED_AT)).first()
    if table.tag():
        first = _next_month(dt.datetime.fromisoformat(table.tag()))
    months, month = [], first
    while month and month <= last:
        months.append(month.date())
        month = _next_month(month)
    if months:
        end = F.lit(month)
        old = {f: raw[f].where(F.col(LOADED_AT) < F.lit(first)) for f in MART_FEEDS}
        new = {f: raw[f].where((F.col(LOADED_AT) >= F.lit(first)) & (F.col(LOADED_AT) < end)) for f in MART_FEEDS}
        refresh_mart(table, old, new, months)
    return refresh_report(table)


def _next_month(day: dt.datetime) -> dt.datetime:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def refresh_report(table: PartitionedTable) -> DataFrame:
    """Rows removed, added and left per refresh and revenue month that it changed."""
    return table.versions().where("partition IS NOT NULL AND removed + added > 0").selectExpr(
        "date(tag) AS refresh_month", "try_cast(partition AS date) AS revenue_month",
        "removed AS rows_removed", "added AS rows_added", "rows AS rows_after")
