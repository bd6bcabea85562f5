"""Marketing click analytics: daily counts, sessions, attribution and identity groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.operators.asof import latest_before
from shopledger.operators.components import connected_components
from shopledger.functions.dates import month_start
from shopledger.operators.sessionize import session_starts
from shopledger.operators.skew import lookup_left
from shopledger.plans.mart import convert_to_usd
from shopledger.plans.transforms import IDENTIFIED
from shopledger.plans.warehouse import Warehouse

SESSION_GAP = dt.timedelta(minutes=30)
ATTRIBUTION_LOOKBACK = dt.timedelta(days=30)
CONVERSION_WINDOW = dt.timedelta(days=30)


def daily_click_counts(wh: Warehouse) -> DataFrame:
    return wh.clicks.groupBy(
        F.to_date("clicked_at").alias("click_date"), "channel", "utm_source"
    ).agg(
        F.count("*").alias("clicks"),
        F.count_if(F.col("client_type") == IDENTIFIED).alias("identified_clicks"),
        F.count_distinct("anonymous_id").alias("visitors"),
        F.count_distinct("customer_id").alias("customers"),
    )


def click_sessions(wh: Warehouse, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Visitor sessions: a new one starts after more than ``gap`` without a click.

    A visitor's clicks without a time form one session of their own, without start and end.
    """
    clicks = wh.clicks.where(F.col("anonymous_id").isNotNull()).select(
        "anonymous_id", "clicked_at", "customer_id"
    )
    starts = session_starts(clicks, "anonymous_id", "clicked_at", int(gap.total_seconds()))
    untimed = clicks.where(F.col("clicked_at").isNull()).withColumn("session_start", F.col("clicked_at"))
    starts = starts.unionByName(untimed)
    return starts.groupBy("anonymous_id", "session_start").agg(
        F.max("clicked_at").alias("session_end"),
        F.count("*").alias("clicks"),
        F.min("customer_id").alias("customer_id"),
    ).select("anonymous_id", "session_start", "session_end", "clicks", "customer_id")


def click_attribution_last_touch(wh: Warehouse, lookback: dt.timedelta = ATTRIBUTION_LOOKBACK) -> DataFrame:
    """Each identified order with the customer's last click in the lookback before it."""
    orders = wh.staged("orders").where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_created_at"
    )
    clicks = wh.clicks.select("customer_id", "click_id", "channel", "campaign", "utm_source", "clicked_at")
    found = latest_before(
        orders, clicks, "customer_id", "order_created_at", "clicked_at",
        ["channel", "campaign", "utm_source"], "click_id",
    )
    window_start = F.col("order_created_at") - F.make_dt_interval(F.lit(int(lookback.days)))
    chosen = F.when(F.col("match.clicked_at") >= window_start, F.col("match"))
    return found.select("order_id", "customer_id", chosen.alias("m")).select(
        "order_id", "customer_id",
        F.col("m.click_id").alias("click_id"),
        F.col("m.channel").alias("channel"),
        F.col("m.campaign").alias("campaign"),
        F.col("m.utm_source").alias("utm_source"),
        F.col("m.clicked_at").alias("clicked_at"),
    )


def _kind() -> Column:
    return F.substring("node", 1, 2)


def _raw_id() -> Column:
    return F.expr("substring(node, 3)")


def _identity_groups(wh: Warehouse) -> DataFrame:
    """(node, component) over visitor and customer ids linked by clicks carrying both.

    Node ids get a kind prefix, ``a:`` for a visitor and ``c:`` for a
    customer, so a visitor id and a customer id with the same text stay apart.
    Every group holds at least one visitor and one customer.
    """
    links = wh.clicks.where(F.col("anonymous_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        F.concat(F.lit("a:"), "anonymous_id").alias("src"),
        F.concat(F.lit("c:"), "customer_id").alias("dst"),
    ).distinct()
    return connected_components(links)


def identity_stitching(wh: Warehouse) -> DataFrame:
    """Group visitor and customer ids linked by clicks carrying both."""
    comp = _identity_groups(wh)
    kind, raw_id = _kind(), _raw_id()
    groups = comp.groupBy("component").agg(
        F.min(F.when(kind == "c:", raw_id)).alias("resolved_customer_id"),
        F.count_if(kind == "c:").alias("group_customers"),
        F.count_if(kind == "a:").alias("group_visitors"),
    )
    visitors = comp.where(kind == "a:").select(raw_id.alias("anonymous_id"), "component")
    return visitors.join(groups, "component").select(
        "anonymous_id", "resolved_customer_id", "group_customers", "group_visitors"
    )


def campaign_revenue_last_touch(wh: Warehouse, lookback: dt.timedelta = ATTRIBUTION_LOOKBACK) -> DataFrame:
    """US-dollar net revenue of identified orders credited to their last-touch click.

    Each identified order counts once, converted as in the mart at its revenue
    date; orders without a click in the lookback form the NULL campaign group.
    """
    touch = click_attribution_last_touch(wh, lookback).select(
        "order_id", "campaign", "channel", "utm_source", "click_id"
    )
    orders = convert_to_usd(
        wh.orders.where(F.col("customer_id").isNotNull()),
        "net_revenue", "currency", "revenue_date", "net_revenue_usd", wh.usd_rates,
    ).select("order_id", "net_revenue_usd")
    per_order = orders.groupBy("order_id").agg(F.sum("net_revenue_usd").alias("net_revenue_usd"))
    credited = touch.join(per_order, "order_id", "left")
    return credited.groupBy("campaign", "channel", "utm_source").agg(
        F.count("*").alias("orders"),
        F.count("click_id").alias("attributed_orders"),
        F.sum("net_revenue_usd").alias("net_revenue_usd"),
    )


def visitor_conversion_funnel(wh: Warehouse, window: dt.timedelta = CONVERSION_WINDOW) -> DataFrame:
    """Per click month: visitors, visitors linked to a customer, and linked visitors who ordered.

    A visitor is linked when its identity group (see ``identity_stitching``)
    holds a customer. A linked visitor converts in a month when any customer
    of its group placed an order at or after the visitor's first click of
    that month and at most ``window`` later. Clicks without a visitor or a
    time, and orders without a customer or a time, take no part.

    The group's latest order up to the end of that window decides: it converts the
    visitor when it is no earlier than the first click. So each visitor-month
    needs a single as-of lookup and is never paired with the group's orders.
    """
    span = F.make_dt_interval(F.lit(window.days), F.lit(0), F.lit(0), F.lit(window.seconds))
    firsts = (
        wh.clicks.where(F.col("anonymous_id").isNotNull() & F.col("clicked_at").isNotNull())
        .groupBy("anonymous_id", month_start(F.to_date("clicked_at")).alias("click_month"))
        .agg(F.min("clicked_at").alias("first_click"))
    )
    comp = _identity_groups(wh)
    visitor_group = comp.where(_kind() == "a:").select(_raw_id().alias("anonymous_id"), "component")
    customer_group = comp.where(_kind() == "c:").select(_raw_id().alias("customer_id"), "component")

    orders = wh.staged("orders").where(F.col("customer_id").isNotNull() & F.col("order_created_at").isNotNull())
    group_orders = lookup_left(
        orders.select("order_id", "customer_id", "order_created_at"), customer_group, "customer_id", "order_id",
        counted=wh.landed("orders"),
    )
    visits = firsts.join(visitor_group, "anonymous_id", "left").withColumn("window_end", F.col("first_click") + span)
    found = latest_before(visits, group_orders, "component", "window_end", "order_created_at", [], "order_id")
    return found.groupBy("click_month").agg(
        F.count("*").alias("visitors"),
        F.count("component").alias("linked_visitors"),
        F.count_if(F.col("match.order_created_at") >= F.col("first_click")).alias("converted_visitors"),
    )
