"""The semantic model over the revenue mart: metrics, dimensions, facts, filters.

Names and synonyms resolve within their kind, exact name first, so
'net revenue' (a metric) and 'net_revenue' (a fact) stay apart. Unknown names
raise ``KeyError``.

Metric sums count every mart row, so an order's amounts repeat across its
item, payment and refund rows; distinct counts do not repeat.

Plan: distinct orders and customers are counted by three shrinking
aggregations, (group, order) then (group, customer) then group, each with a
map-side partial step, instead of a row-multiplying distinct expansion. A
customer is a function of the order, so the first level loses nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Time dimensions with their synonyms.
TIME_DIMENSIONS: dict[str, tuple[str, ...]] = {
    "revenue_date": ("order date",),
    "revenue_month": ("month of revenue",),
    "revenue_quarter": ("quarter of revenue",),
    "processed_date": ("payment date", "payment processed date"),
    "processed_month": ("month of payment",),
    "processed_quarter": ("quarter of payment",),
    "refunded_date": ("refund date", "date of refund"),
    "refunded_month": ("month of refund",),
    "refunded_quarter": ("quarter of refund",),
}

# Dimensions with their synonyms; order_currency is the mart's currency column.
DIMENSIONS: dict[str, tuple[str, ...]] = {
    "order_id": ("order number", "order reference"),
    "customer_id": ("customer", "customer reference"),
    "client_type": ("customer type", "type of client"),
    "order_status": ("status", "order state"),
    "order_currency": ("currency", "order currency code"),
    "product_id": ("sku", "product sku"),
    "product_name": ("product", "item", "item name"),
    "country": ("customer country", "region"),
    "marketing_opt_in": ("opted in", "marketing consent"),
    "payment_provider": ("provider", "payment processor"),
    "payment_status": ("payment outcome", "payment result"),
    "payment_currency": ("currency of payment",),
    "refund_currency": ("currency of refund",),
    "refund_reason": ("reason for refund", "refund cause"),
}

DIMENSION_COLUMNS = {name: name for name in DIMENSIONS} | {"order_currency": "currency"}

# Row-level facts with their synonyms.
FACTS: dict[str, tuple[str, ...]] = {
    "net_revenue": ("raw revenue", "revenue original currency"),
    "normalised_revenue": ("revenue usd", "revenue in dollars", "usd revenue"),
    "payment_amount": ("amount paid", "payment original currency"),
    "normalised_payment_amount": ("payment amount usd", "payment in dollars"),
    "refund_amount": ("amount refunded", "refund original currency"),
    "normalised_refund_amount": ("refund amount usd", "refund in dollars"),
}

# Metrics with their synonyms.
METRICS: dict[str, tuple[str, ...]] = {
    "total_revenue_usd": ("total revenue", "revenue", "gross revenue"),
    "total_payment_amount_usd": ("total payments", "total collected", "total paid"),
    "total_refunds_usd": ("total refunds", "refunded amount", "total refunded"),
    "net_revenue_after_refunds_usd": ("net revenue", "revenue after refunds", "revenue net of refunds"),
    "order_count": ("number of orders", "orders", "total orders"),
    "customer_count": ("number of customers", "unique customers", "total customers"),
}
METRIC_ORDER = tuple(METRICS)

# Named filters with their synonyms and predicates.
FILTERS: dict[str, tuple[str, ...]] = {
    "successful_payments_only": ("authorized payments", "successful orders", "completed payments"),
    "orders_with_refunds": ("refunded orders", "orders that were refunded"),
    "marketing_opted_in": ("opted in customers", "marketing consented"),
}


def filter_predicate(name: str) -> Column:
    if name == "successful_payments_only":
        return F.col("payment_status") == "authorized"
    if name == "orders_with_refunds":
        return F.col("refund_amount").isNotNull()
    if name == "marketing_opted_in":
        return F.col("marketing_opt_in")
    raise KeyError(name)


def resolve(name: str, kind: dict[str, tuple[str, ...]]) -> str:
    """Canonical name for ``name`` within one kind: exact name, then synonym."""
    if name in kind:
        return name
    for canonical, synonyms in kind.items():
        if name in synonyms:
            return canonical
    raise KeyError(f"unknown name {name!r}")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def metric_table(df: DataFrame, group_by: Sequence[str | Column] = (), metrics: Sequence[str] = METRIC_ORDER) -> DataFrame:
    """The six revenue metrics (or a subset) per group of mart rows.

    ``group_by`` names or expressions; an empty grouping gives one row even
    for an empty input (sums NULL, counts 0, net 0).
    """
    groups = [F.col(g) if isinstance(g, str) else g for g in group_by]
    names = df.select(*groups).columns
    keys = [f"__key{i}" for i in range(len(groups))]  # a group may be named like a column of the mart
    keyed = df.select(*[g.alias(k) for g, k in zip(groups, keys)], "order_id", "customer_id", *_amounts())
    return _metrics_of(keyed, dict(zip(keys, names)), metrics)


SUMS = ("__rev", "__pay", "__ref", "__net")


def _amounts() -> list[Column]:
    """What the metrics add up, per mart row."""
    net = _zero("normalised_revenue") - _zero("normalised_refund_amount")
    found = ("normalised_revenue", "normalised_payment_amount", "normalised_refund_amount")
    return [*[F.col(c).alias(s) for c, s in zip(found, SUMS)], net.alias("__net")]


def _metrics_of(keyed: DataFrame, keys: dict[str, str], metrics: Sequence[str] = METRIC_ORDER) -> DataFrame:
    """Metrics per group from rows, or sums of rows, with order, customer and ``SUMS``; ``keys`` maps columns to output names."""
    sums = [F.sum(c).alias(c) for c in SUMS]
    per_order = keyed.groupBy(*keys, "order_id", "customer_id").agg(*sums)
    per_customer = per_order.groupBy(*keys, "customer_id").agg(*sums, F.count("order_id").alias("__orders"))
    out = per_customer.groupBy(*keys).agg(
        *sums,
        F.sum("__orders").alias("__orders"),
        F.count("customer_id").alias("__customers"),
    )
    columns = {
        "total_revenue_usd": F.col("__rev"),
        "total_payment_amount_usd": F.col("__pay"),
        "total_refunds_usd": F.col("__ref"),
        "net_revenue_after_refunds_usd": F.coalesce(F.col("__net"), F.lit(0.0)),
        "order_count": F.coalesce(F.col("__orders"), F.lit(0)).cast("long"),
        "customer_count": F.col("__customers").cast("long"),
    }
    return out.select(*[F.col(k).alias(n) for k, n in keys.items()], *[columns[m].alias(m) for m in metrics])


def metric_query(mart: DataFrame, metrics: Sequence[str], by: Sequence[str] = (), filters: Sequence[str] = ()) -> DataFrame:
    """Answer metrics by time dimensions or dimensions, over filtered mart rows.

    Every name may be a canonical name or a synonym. Output columns are the
    canonical dimension names, then the canonical metric names. Callers
    chain ``orderBy`` and ``limit`` as needed.
    """
    metric_names = [resolve(m, METRICS) for m in metrics]
    groups: list[Column] = []
    for name in by:
        try:
            dim = resolve(name, TIME_DIMENSIONS)
            groups.append(F.col(dim).alias(dim))
        except KeyError:
            dim = resolve(name, DIMENSIONS)
            groups.append(F.col(DIMENSION_COLUMNS[dim]).alias(dim))
    rows = mart
    for f in filters:
        rows = rows.where(filter_predicate(resolve(f, FILTERS)))
    return metric_table(rows, groups, metric_names)


def answers(mart: DataFrame, questions: Sequence[dict[str, Sequence[str]]]) -> DataFrame:
    """Several two-way questions in one table: (question, group_1, group_2, metric, value).

    Each question holds the arguments of ``metric_query`` with two names in
    ``by``; questions are numbered from 1 and group values are given as text.
    """
    parts = []
    for number, question in enumerate(questions, 1):
        table = metric_query(mart, **question)
        first, second, *metrics = table.columns
        values = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        parts.append(table.select(
            F.lit(number).alias("question"), F.col(first).cast("string").alias("group_1"),
            F.col(second).cast("string").alias("group_2"), F.inline(F.array(*values)),
        ))
    return reduce(DataFrame.unionByName, parts)


def fact_detail(mart: DataFrame, dimensions: Sequence[str], facts: Sequence[str] = tuple(FACTS)) -> DataFrame:
    """Row-level amounts beside chosen dimensions, one row per mart row."""
    cols: list[Column] = []
    for name in dimensions:
        try:
            dim = resolve(name, TIME_DIMENSIONS)
            cols.append(F.col(dim))
        except KeyError:
            dim = resolve(name, DIMENSIONS)
            cols.append(F.col(DIMENSION_COLUMNS[dim]).alias(dim))
    return mart.select(*cols, *[F.col(resolve(f, FACTS)) for f in facts])


#: What each dimension describes. Dimensions of one kind are summed up together, per order.
KINDS = (
    ("order_id", "customer_id", "client_type", "order_status", "order_currency", "country", "marketing_opt_in",
     "revenue_date", "revenue_month", "revenue_quarter"),
    ("product_id", "product_name"),
    ("payment_provider", "payment_status", "payment_currency", "processed_date", "processed_month", "processed_quarter"),
    ("refund_currency", "refund_reason", "refunded_date", "refunded_month", "refunded_quarter"),
)


def metrics_by_each(mart: DataFrame, label: str, value: str, columns: dict[str, Column]) -> DataFrame:
    """Metrics per (name, value) for each named column (all of one type), in one pass over the mart.

    Mart rows are first summed up per order and combination of values, once for each
    of the ``KINDS``: the order's own values, its products, payments and refunds. Only these few
    summaries are unpivoted into a row per name. The mart lies together by order, so
    they need no shuffle.
    """
    kinds = [[n for n in kind if n in columns] for kind in KINDS]
    kinds = [kind for kind in kinds if kind]
    views = [F.struct(F.lit(i).alias("kind"), F.array(*[columns[n] for n in kind]).alias("values")) for i, kind in enumerate(kinds)]
    rows = mart.select("order_id", "customer_id", F.explode(F.array(*views)).alias("view"), *_amounts())
    summaries = rows.groupBy("order_id", "customer_id", "view").agg(*[F.sum(c).alias(c) for c in SUMS])
    names = F.array(*[F.array(*[F.lit(n) for n in kind]) for kind in kinds])
    pairs = F.arrays_zip(names[F.col("view.kind")].alias("n"), F.col("view.values").alias("v"))
    single = summaries.select("order_id", "customer_id", *SUMS, F.explode(pairs).alias("pair"))
    keyed = single.select(F.col("pair.n").alias("__name"), F.col("pair.v").alias("__value"), "order_id", "customer_id", *SUMS)
    return _metrics_of(keyed, {"__name": label, "__value": value})


def metrics_by_time(mart: DataFrame) -> DataFrame:
    return metrics_by_each(mart, "time_dimension", "period", {name: F.col(name) for name in TIME_DIMENSIONS})


def metrics_by_dimension(mart: DataFrame) -> DataFrame:
    columns = {name: F.col(DIMENSION_COLUMNS[name]).cast("string") for name in DIMENSIONS}
    return metrics_by_each(mart, "dimension", "value", columns)
