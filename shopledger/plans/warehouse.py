"""The warehouse layers over one folder of delivered feed tables.

``Warehouse(spark, root)`` exposes every layer as a lazy DataFrame: landed
raw tables, staged views, transform tables and the revenue mart. Nothing is
computed until a result is written or collected, so each query pays only for
the layers it uses and Catalyst prunes the columns it does not.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators.lookup import bounded_broadcast
from shopledger.plans import mart as mart_plan
from shopledger.plans import transforms as tr
from shopledger.plans.staging import STAGERS
from shopledger.sources.raw import landed_feed, read_feed


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._landed: dict[str, DataFrame] = {}
        self._staged: dict[str, DataFrame] = {}

    def landed(self, feed: str) -> DataFrame:
        if feed not in self._landed:
            self._landed[feed] = landed_feed(self.spark, self.root, feed)
        return self._landed[feed]

    def staged(self, feed: str) -> DataFrame:
        if feed not in self._staged:
            self._staged[feed] = STAGERS[feed](self.landed(feed))
        return self._staged[feed]

    @cached_property
    def orders(self) -> DataFrame:
        return tr.orders_enriched(self.staged("orders"))

    @cached_property
    def order_items(self) -> DataFrame:
        return tr.order_items_enriched(self.staged("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return tr.payments_enriched(self.staged("payments"))

    @cached_property
    def refunds(self) -> DataFrame:
        return tr.refunds_enriched(self.staged("refunds"))

    @cached_property
    def customers(self) -> DataFrame:
        """Customer dimension as a first run builds it."""
        return tr.customer_rows(self.staged("customers"))

    @cached_property
    def fx_rates(self) -> DataFrame:
        return tr.fx_rates_clean(self.staged("fx_rates"))

    @cached_property
    def clicks(self) -> DataFrame:
        return tr.clicks_enriched(self.staged("marketing_clicks"))

    @cached_property
    def usd_rates(self) -> DataFrame:
        """USD-based rate rows, broadcast when the raw rate table is small."""
        rates = mart_plan.usd_rates(self.fx_rates)
        return bounded_broadcast(rates, upper_bound=read_feed(self.spark, self.root, "fx_rates"))

    @cached_property
    def mart(self) -> DataFrame:
        return mart_plan.revenue_mart(
            self.orders, self.order_items, self.payments, self.refunds, self.customers, self.usd_rates,
            delivered_orders=read_feed(self.spark, self.root, "orders"),
        )
